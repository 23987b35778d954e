"""Reconcile flights across the stored layers and against a second publisher."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import named
from skyledger.plans.bronze import BRONZE
from skyledger.plans.flights import clean_columns, load_flights
from skyledger.plans.gold import AIRLINE_KPIS, AIRPORT_PERFORMANCE, publish_gold
from skyledger.plans.silver import SILVER, build_bronze_silver_warehouse
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY
from skyledger.session import map_concurrently
from skyledger.sources import dataset
from skyledger.sources.warehouse import Warehouse, collect_partitions

# A flight matches across publishers when all of these columns are equal.
COMPARED_COLUMNS = ("dep_delay", "arr_delay", "is_cancelled")


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Return monthly row counts for each stored layer, with a breakdown of the differences."""
    # Shuffle one row per service and month, using a bitmask of days. Bit 0 marks a null date.
    service_key = [name for name in FLIGHT_KEY if name != "flight_date"]
    day_bitmask = "bit_or(shiftleft(1L, coalesce(dayofmonth(flight_date), 0)))"
    silver_counts = (
        warehouse.read(SILVER)
        .groupBy("year_month", F.trunc("flight_date", "month"), *service_key)
        .agg(*named(keys=f"bigint(bit_count({day_bitmask}))", copies="count(*)"))
    )
    layers = [
        clean_columns(warehouse.read(BRONZE), ["year_month"]).selectExpr(
            "*", "1L AS reports"
        ),
        silver_counts.select("year_month", "keys", "copies"),
        warehouse.read(AIRLINE_KPIS).select("year_month", "total_flights"),
        warehouse.read(AIRPORT_PERFORMANCE).select("year_month", "total_departures"),
    ]
    # A union preserves the null month and any month that is missing from one of the layers.
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), layers
    ).fillna(0)
    return combined.groupBy("year_month").agg(
        *named(
            bronze_rows="sum(reports)",
            flight_keys="sum(keys)",
            superseded_rows="sum(reports) - sum(keys)",
            lookup_copies="sum(copies) - sum(keys)",
            silver_rows="sum(copies)",
            airline_gold_flights="sum(total_flights)",
            airport_gold_flights="sum(total_departures)",
        )
    )


def reconcile_sources(flights: DataFrame, extracts: DataFrame) -> DataFrame:
    """Count single-source, matching and mismatched keys per airline and month in raw ``extracts``."""
    columns = [*FLIGHT_KEY, "year_month", *COMPARED_COLUMNS]
    external = clean_columns(extracts, columns).filter("flight_date IS NOT NULL")
    # Use a literal list of months so the filter is pushed down ahead of deduplication.
    internal = flights.filter(
        F.col("year_month").isin(sorted(collect_partitions(external, "year_month")))
    )
    combined = internal.selectExpr(*columns, "true AS is_ours").unionByName(
        external.selectExpr(*columns, "false AS is_ours")
    )
    values_match = " AND ".join(
        f"(count({name}) = 0 OR count({name}) = count(*) AND min({name}) = max({name}))"
        for name in COMPARED_COLUMNS
    )
    return (
        combined.groupBy(*FLIGHT_KEY, "year_month")
        .agg(
            *named(
                in_ours="any(is_ours)", in_theirs="any(NOT is_ours)", same=values_match
            )
        )
        .groupBy("year_month", "airline_code")
        .agg(
            *named(
                only_in_reports="count_if(NOT in_theirs)",
                only_in_extracts="count_if(NOT in_ours)",
                agreeing="count_if(in_ours AND in_theirs AND same)",
                differing="count_if(in_ours AND in_theirs AND NOT same)",
            )
        )
    )


@query
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layers and reconcile their row counts by month.

    Rows are only dropped when superseded, and only added by fan-out on duplicate airport codes.
    """
    warehouse = build_bronze_silver_warehouse(spark, data_dir)
    monthly_tables = [AIRLINE_KPIS, AIRPORT_PERFORMANCE]
    map_concurrently(
        spark, lambda table: publish_gold(warehouse, table), monthly_tables
    )
    return reconcile_layers(warehouse)


@query
def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded flights against a second publisher.

    Returns counts of single-source, matching and mismatched flights per month and airline.
    """
    flights = load_flights(spark, data_dir, *COMPARED_COLUMNS)
    return reconcile_sources(flights, dataset.read_extracts(spark, data_dir))
