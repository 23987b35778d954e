"""Build the airport dimension and join it to each flight's origin and destination."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import named, parse_number
from skyledger.operators.joins import broadcast_if_small, join_dimension
from skyledger.queries import query
from skyledger.sources import dataset, scratch
from skyledger.sources.airports import parse_document_entries, warn_of_malformed
from skyledger.sources.warehouse import Table

AIRPORTS = Table(
    "airports",
    quality="silver",
    comment="Airports with a usable code and position; a code may be listed more than once",
)

ROUTE_ENDPOINTS = ("origin", "dest")

# Maps each dimension attribute to its expression over the raw fields.
ATTRIBUTES = {
    "airport_name": "name",
    "airport_city": "city",
    "airport_country": "country",
    "lat": parse_number("latitude"),
    "lon": parse_number("longitude"),
    "tz_offset": parse_number("timezone"),
    "tz_database": "tz_database",
}

# The columns that ``enrich_with_airports`` adds.
LOOKUP_COLUMNS = (
    *(
        f"{endpoint}_{attribute}"
        for endpoint in ROUTE_ENDPOINTS
        for attribute in ATTRIBUTES
    ),
    *(f"dq_unknown_{endpoint}_airport" for endpoint in ROUTE_ENDPOINTS),
)


def build_airport_dimension(entries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return typed entries with an IATA code and valid coordinates. Duplicate codes are kept."""
    with_code = entries.filter(r"iata NOT IN ('', r'\N')")
    typed = with_code.select(*passthrough_cols, *named(iata="trim(iata)", **ATTRIBUTES))
    return typed.filter("abs(lat) <= 90 AND abs(lon) <= 180")


def unambiguous_airports(airports: DataFrame, *attributes: str) -> DataFrame:
    """Return ``iata`` and ``attributes`` for codes that appear exactly once in the dimension."""
    agg_exprs = named(
        entries="count(*)", **{name: f"max({name})" for name in attributes}
    )
    return (
        airports.groupBy("iata").agg(*agg_exprs).filter("entries = 1").drop("entries")
    )


def enrich_with_airports(
    flights: DataFrame, airports: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Add origin and destination airport attributes, and flag codes missing from the dimension.

    Codes are trimmed for the lookup only. Duplicate dimension codes produce one row per match.
    ``can_broadcast`` is passed to ``broadcast_if_small``.
    """
    dimension = broadcast_if_small(
        airports.selectExpr("iata", *ATTRIBUTES), can_broadcast
    )
    for endpoint in ROUTE_ENDPOINTS:
        flights = join_dimension(
            flights, dimension, f"trim({endpoint}_code)", "iata", f"{endpoint}_"
        )
    flags = [
        f"{endpoint}_lat IS NULL AS dq_unknown_{endpoint}_airport"
        for endpoint in ROUTE_ENDPOINTS
    ]
    return flights.selectExpr("*", *flags)


def load_dimension_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from the airport documents in ``data_dir``, keeping source file names."""
    entries = parse_document_entries(dataset.airport_documents(spark, data_dir))
    return build_airport_dimension(entries, "file_name")


@query
def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current airport list as a lookup table.

    Entries without a code or valid coordinates are dropped. Duplicate codes are kept.
    """
    return build_airport_dimension(dataset.airports(spark, data_dir))


@query
def load_airport_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON documents of the next airport list into the dimension table.

    A malformed document is logged by name and skipped entirely, rather than partially loaded.
    Returns one row per accepted entry.
    """
    warn_of_malformed(dataset.airport_documents(spark, data_dir))
    warehouse = scratch.new_warehouse(spark)
    warehouse.replace(AIRPORTS, load_dimension_from_documents(spark, data_dir))
    return warehouse.read(AIRPORTS)
