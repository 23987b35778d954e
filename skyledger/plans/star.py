"""A star schema at flight grain, for dashboards that drill down from the KPI tables.

Surrogate keys never change once assigned, so saved filters and extracts stay valid.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import named
from skyledger.operators.joins import broadcast_if_small, fits_broadcast
from skyledger.operators.latest import WriteLayout, filter_newer_than_stored
from skyledger.operators.numbering import add_row_index
from skyledger.plans.airports import clean_airports
from skyledger.plans.flights import clean_columns, recency_order
from skyledger.plans.upserts import replace_rows
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY
from skyledger.session import map_concurrently
from skyledger.sources import dataset, scratch
from skyledger.sources.warehouse import Table, Warehouse, collect_partitions

UNKNOWN_ID = 0


@dataclass(frozen=True, kw_only=True)
class Dimension(Table):
    """A table of ``id`` and ``code``. ``roles`` maps fact foreign keys to code expressions."""

    quality: str = "gold"
    roles: dict[str, str]


AIRLINES = Dimension(
    name="dim_airline", comment="Airlines", roles={"airline_id": "airline_code"}
)
AIRCRAFT = Dimension(
    name="dim_aircraft",
    comment="Aircraft by registration",
    roles={"aircraft_id": "nullif(tail_number, '')"},
)
AIRPORTS = Dimension(
    name="dim_airport",
    comment="Airports that flights name, whether the airport list knows them or not",
    roles={"origin_id": "trim(origin_code)", "dest_id": "trim(dest_code)"},
)
DIMENSIONS = (AIRLINES, AIRCRAFT, AIRPORTS)
FLIGHT_FACTS = Table(
    "fact_flight",
    quality="gold",
    comment="The newest report of each flight, with the ids of its airline, aircraft and airports",
    partition_by="year_month",
)

_FACT_SOURCE_COLUMNS = [*FLIGHT_KEY, "year_month", "arr_delay", "tail_number"]
_SERVICE_KEY = ("origin_code", "dest_code", "airline_code", "flight_number")
_MONTHLY_LAYOUT = WriteLayout(
    "year_month", order=("year_month", *_SERVICE_KEY), together=_SERVICE_KEY
)


def load_star(warehouse: Warehouse, reports: DataFrame, airports: DataFrame) -> None:
    """Assign surrogate keys to new dimension members, then upsert raw reports into the fact table.

    Dimensions are insert-only and written first, so referential integrity holds even if the load
    is interrupted. Reloading the same reports is idempotent.
    """
    recency = f"struct({', '.join(recency_order(_FACT_SOURCE_COLUMNS))}) AS recency"
    incoming = clean_columns(
        reports.selectExpr("*", recency), [*_FACT_SOURCE_COLUMNS, "recency"]
    )
    existing = incoming.limit(0)
    if warehouse.exists(FLIGHT_FACTS):
        existing = warehouse.read(
            FLIGHT_FACTS, collect_partitions(incoming, "year_month")
        )
    newer = filter_newer_than_stored(
        incoming, existing, FLIGHT_KEY, ["recency"], _MONTHLY_LAYOUT
    )
    changes = scratch.materialize(newer)
    names = airports.groupBy(*named(code="iata")).agg(*named(name="min(airport_name)"))

    def update_dimension(dimension: Dimension) -> None:
        _add_members(
            warehouse, dimension, changes, names if dimension is AIRPORTS else None
        )

    map_concurrently(warehouse.spark, update_dimension, DIMENSIONS)
    facts, laid_out = changes, True
    for dimension in DIMENSIONS:
        dim_keys = warehouse.read(dimension).select("id", "code")
        can_broadcast = fits_broadcast(dim_keys)
        lookup = broadcast_if_small(dim_keys, can_broadcast)
        laid_out = laid_out and can_broadcast
        for role, code_expr in dimension.roles.items():
            facts = facts.selectExpr("*", f"{code_expr} AS code").join(
                lookup, "code", "left"
            )
            facts = facts.selectExpr(
                "* EXCEPT (id, code)", f"coalesce(id, {UNKNOWN_ID}) AS {role}"
            )
    replace_rows(
        warehouse,
        FLIGHT_FACTS,
        collect_partitions(changes, "year_month"),
        removed_keys=changes.filter("previous IS NOT NULL").select(*FLIGHT_KEY),
        added=facts.drop("tail_number", "previous"),
        laid_out=laid_out,
    )


def read_star(warehouse: Warehouse) -> DataFrame:
    """Return each flight with its four foreign keys, their dimension codes and airport names."""
    role_columns = {
        "airline_id": ["code AS airline"],
        "aircraft_id": ["code AS aircraft"],
        "origin_id": ["code AS origin_airport", "name AS origin_name"],
        "dest_id": ["code AS dest_airport", "name AS dest_name"],
    }
    flights = warehouse.read(FLIGHT_FACTS)
    for dimension in DIMENSIONS:
        members = broadcast_if_small(warehouse.read(dimension))
        for role in dimension.roles:
            flights = flights.join(
                members.selectExpr(f"id AS {role}", *role_columns[role]), role
            )
    attributes = [
        "airline",
        "aircraft",
        "origin_airport",
        "dest_airport",
        "origin_name",
        "dest_name",
    ]
    return flights.select(*FLIGHT_KEY, "arr_delay", *role_columns, *attributes)


def _add_members(
    warehouse: Warehouse,
    dimension: Dimension,
    flights: DataFrame,
    attributes: DataFrame | None,
) -> None:
    def with_attributes(members: DataFrame) -> DataFrame:
        return (
            members if attributes is None else members.join(attributes, "code", "left")
        )

    table_exists = warehouse.exists(dimension)
    unknown_member = warehouse.spark.sql(
        f"SELECT string(NULL) AS code, {UNKNOWN_ID}L AS id"
    )
    members = (
        warehouse.read(dimension) if table_exists else with_attributes(unknown_member)
    )
    codes = flights.selectExpr(
        f"explode(array({', '.join(dimension.roles.values())})) AS code"
    )
    new_codes = codes.dropna().distinct().join(members, "code", "anti")
    if table_exists and new_codes.isEmpty():
        return
    [max_id] = members.selectExpr("max(id)").first()
    new_members = add_row_index(new_codes, ["code"], "id").selectExpr(
        "code", f"id + {max_id + 1} AS id"
    )
    warehouse.replace(dimension, members.unionByName(with_attributes(new_members)))


@query
def flight_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing year, then the incremental updates, into a star schema.

    Returns one row per flight, joined to the stored dimensions.
    """
    warehouse = scratch.new_warehouse(spark)
    airports = clean_airports(spark, data_dir)
    reports = dataset.reports(spark, data_dir)
    for year in sorted(collect_partitions(reports, "folder_year"), key=str):
        load_star(
            warehouse, reports.filter(f"folder_year <=> {year or 'NULL'}"), airports
        )
    load_star(warehouse, dataset.updates(spark, data_dir), airports)
    return read_star(warehouse)
