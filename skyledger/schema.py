"""Schemas of the raw inputs, and the key columns that identify a flight."""

from collections.abc import Mapping

# Declared flight report schema. Column order matters: it breaks ties between reports.
REPORT_COLUMNS = {
    "flightdate": "string",
    "reporting_airline": "string",
    "iata_code_reporting_airline": "string",
    "tail_number": "string",
    "flight_number_reporting_airline": "bigint",
    "origin": "string",
    "origincityname": "string",
    "originstate": "string",
    "dest": "string",
    "destcityname": "string",
    "deststate": "string",
    "crsdeptime": "bigint",
    "deptime": "double",
    "depdelay": "double",
    "depdelayminutes": "double",
    "depdel15": "double",
    "departuredelaygroups": "double",
    "crsarrtime": "bigint",
    "arrtime": "double",
    "arrdelay": "double",
    "arrdelayminutes": "double",
    "arrivaldelaygroups": "double",
    "cancelled": "double",
    "cancellationcode": "string",
    "diverted": "double",
    "crselapsedtime": "double",
    "actualelapsedtime": "double",
    "airtime": "double",
    "flights": "double",
    "distance": "double",
    "distancegroup": "bigint",
    "carrierdelay": "double",
    "weatherdelay": "double",
    "nasdelay": "double",
    "securitydelay": "double",
    "lateaircraftdelay": "double",
}

# Raw-to-silver name mapping for columns whose values pass through unchanged.
CLEAN_NAMES = {
    "reporting_airline": "airline_code",
    "iata_code_reporting_airline": "iata_code",
    "tail_number": "tail_number",
    "flight_number_reporting_airline": "flight_number",
    "origin": "origin_code",
    "origincityname": "origin_city",
    "originstate": "origin_state",
    "dest": "dest_code",
    "destcityname": "dest_city",
    "deststate": "dest_state",
    "depdelay": "dep_delay",
    "depdelayminutes": "dep_delay_min",
    "arrdelay": "arr_delay",
    "arrdelayminutes": "arr_delay_min",
    "cancellationcode": "cancellation_code",
    "crselapsedtime": "crs_elapsed_time",
    "actualelapsedtime": "actual_elapsed_time",
    "airtime": "air_time",
    "flights": "flights",
    "distance": "distance",
    "distancegroup": "distance_group",
    "carrierdelay": "carrier_delay",
    "weatherdelay": "weather_delay",
    "nasdelay": "nas_delay",
    "securitydelay": "security_delay",
    "lateaircraftdelay": "late_aircraft_delay",
}

# Airport list schema. Every field either arrives as a string or is read as one.
AIRPORT_COLUMNS = dict.fromkeys(
    (
        "iata",
        "name",
        "city",
        "country",
        "latitude",
        "longitude",
        "timezone",
        "tz_database",
    ),
    "string",
)

# The five causes that delay minutes are attributed to, in tie-breaking order.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COLUMNS = tuple(f"{cause}_delay" for cause in CAUSES)

LINEAGE_COLUMNS = ("source_file", "ingestion_time")
FLIGHT_KEY = (
    "flight_date",
    "airline_code",
    "flight_number",
    "origin_code",
    "dest_code",
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
