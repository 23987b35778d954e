"""Expressions for airport codes, routes and distances."""

EARTH_RADIUS_MILES = 3958.8
ROUTE_SEPARATOR = "→"

# Reported distances outside this range (in miles) are treated as invalid.
PLAUSIBLE_DISTANCE = "(distance BETWEEN 1 AND 10000)"


def route_ends(origin: str, dest: str) -> dict[str, str]:
    """Return ``route_origin`` and ``route_dest``, sorted so both directions map to the same route.

    Avoids ``least`` and ``greatest``, which skip nulls and would return the non-null code for both
    endpoints.
    """
    is_sorted = f"{origin} < {dest}"
    return {
        "route_origin": f"if({is_sorted}, {origin}, {dest})",
        "route_dest": f"if({is_sorted}, {dest}, {origin})",
    }


def route_key(origin: str, dest: str) -> str:
    """Build a route's display name, omitting null endpoints."""
    return f"concat_ws('{ROUTE_SEPARATOR}', {origin}, {dest})"


def normalize_code(code: str) -> str:
    """Normalize a code to upper-case ASCII letters and digits so that misspellings can be matched."""
    return f"upper(regexp_replace({code}, '[^A-Za-z0-9]', ''))"


def haversine_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the haversine distance in miles between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_MILES}D * asin(sqrt(if({haversine} > 1, 1D, {haversine}))))"
