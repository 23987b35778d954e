"""Incrementally update the silver and gold tables.

The flight key contains the date, so all reports for a flight fall in one monthly silver partition.
These jobs read and overwrite whole partitions, and are idempotent and safe to restart.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import named, quote_literal
from skyledger.functions.punctuality import build_measures
from skyledger.operators.joins import sparse_left_join
from skyledger.operators.latest import WriteLayout, filter_newer_than_stored
from skyledger.plans.airports import (
    AIRPORTS,
    LOOKUP_COLUMNS,
    enrich_with_airports,
    clean_airports,
    load_dimension_from_documents,
)
from skyledger.plans.bronze import BRONZE, load_batch
from skyledger.plans.flights import latest_flights, latest_flights_by_month
from skyledger.plans.gold import (
    GOLD_TABLES,
    GoldTable,
    publish_gold,
    find_stale_periods,
)
from skyledger.plans.silver import (
    SILVER,
    store_silver,
    read_stored_flights,
    build_bronze_silver_warehouse,
    build_silver_warehouse,
)
from skyledger.plans.upserts import replace_rows
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY
from skyledger.session import map_concurrently
from skyledger.sources import dataset, scratch
from skyledger.sources.warehouse import Partition, Warehouse, collect_partitions


def merge_into_silver(
    warehouse: Warehouse, reports: DataFrame, airports: DataFrame
) -> DataFrame:
    """Upsert reports into silver, ignoring any that are not newer than the existing row.

    Only months with changed flights are rewritten, and their unchanged rows are not shuffled.
    Returns the key of each changed flight and its ``merge_action``, INSERTED or UPDATED.
    """
    # Materialize ``incoming`` and ``changes``, as both are small and used several times.
    incoming = scratch.materialize(latest_flights(reports))
    existing = warehouse.read(SILVER, collect_partitions(incoming, "year_month"))
    recency_columns = ["ingestion_time", "source_file"]
    layout = WriteLayout("year_month", order=("year_month", *SILVER.sort_by))
    newer = filter_newer_than_stored(
        incoming, existing, FLIGHT_KEY, recency_columns, layout
    )
    action_expr = "if(previous IS NULL, 'INSERTED', 'UPDATED') AS merge_action"
    changes = scratch.materialize(newer.selectExpr(*incoming.columns, action_expr))

    updated_keys = changes.filter("merge_action = 'UPDATED'").selectExpr(*FLIGHT_KEY)
    upserts = enrich_with_airports(changes.drop("merge_action"), airports)
    replace_rows(
        warehouse,
        SILVER,
        collect_partitions(changes, "year_month"),
        updated_keys,
        upserts,
    )
    return changes.selectExpr(*FLIGHT_KEY, "merge_action")


def update_gold(warehouse: Warehouse) -> dict[str, set[Partition]]:
    """Rebuild the gold periods whose silver rows have changed and return them by table name.

    Each gold table records its silver source digests, so this catches up after any number of
    merges, backfills or micro-batches, and after an interruption between silver and gold writes.
    """

    def refresh_table(table: GoldTable) -> set[Partition]:
        periods = find_stale_periods(warehouse, table)
        if "built_from" not in warehouse.notes(table):
            publish_gold(warehouse, table)
        elif periods:
            publish_gold(warehouse, table, periods=periods)
        return periods

    rebuilt = map_concurrently(warehouse.spark, refresh_table, GOLD_TABLES)
    return {
        table.name: periods for table, periods in zip(GOLD_TABLES, rebuilt, strict=True)
    }


def backfill_year(warehouse: Warehouse, airports: DataFrame, year: int) -> None:
    """Rebuild one flight year of silver from bronze, regardless of the reports' landing folders."""
    # The prefix filter is pushed down to the Parquet scan, which skips row groups of other years.
    reports = warehouse.read(BRONZE).filter(
        F.col("flightdate").startswith(f"{year:04d}-")
    )
    flights = latest_flights_by_month(reports).filter("flight_date IS NOT NULL")
    months = [f"{year:04d}-{month:02d}" for month in range(1, 13)]
    store_silver(warehouse, flights, airports, months, laid_out=True)


def reenrich_silver(warehouse: Warehouse, airports: DataFrame) -> None:
    """Re-enrich silver with a new airport dimension without reading bronze."""
    store_silver(
        warehouse,
        read_stored_flights(warehouse, laid_out=True),
        airports,
        laid_out=True,
    )


@query
def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then upsert the new deliveries without a full rebuild.

    Returns all of silver, with a ``merge_action`` of INSERTED, UPDATED or KEPT on each row.
    """
    warehouse = build_silver_warehouse(spark, data_dir)
    updates = dataset.updates(spark, data_dir)
    changes = merge_into_silver(warehouse, updates, clean_airports(spark, data_dir))
    merged = sparse_left_join(warehouse.read(SILVER), changes, FLIGHT_KEY)
    return merged.fillna({"merge_action": "KEPT"})


@query
def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, upsert the new deliveries, then refresh gold incrementally.

    Returns one row per gold table and period, with row and flight counts and a ``rebuilt`` flag.
    """
    warehouse = build_silver_warehouse(spark, data_dir)
    update_gold(warehouse)
    merge_into_silver(
        warehouse, dataset.updates(spark, data_dir), clean_airports(spark, data_dir)
    )
    rebuilt = update_gold(warehouse)

    def summarize_table(table: GoldTable) -> DataFrame:
        is_rebuilt = " OR ".join(
            f"period <=> {quote_literal(period)}" for period in rebuilt[table.name]
        )
        return (
            warehouse.read(table)
            .groupBy(*named(period=f"string({table.partition_by})"))
            .agg(
                *named(
                    row_count="count(*)", flights_covered=f"sum({table.flights_column})"
                )
            )
            .selectExpr(
                f"{quote_literal(table.name)} AS table_name",
                "period",
                f"{is_rebuilt or 'false'} AS rebuilt",
                "row_count",
                "flights_covered",
            )
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, summarize_table, GOLD_TABLES)
    )


@query
def year_backfill(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Load the new deliveries into bronze, then backfill a single flight ``year`` of silver.

    Returns monthly silver totals, which show that the other years are unchanged.
    """
    warehouse = build_bronze_silver_warehouse(spark, data_dir)
    load_batch(warehouse, dataset.updates(spark, data_dir), "updates")
    backfill_year(warehouse, clean_airports(spark, data_dir), year)
    return (
        warehouse.read(SILVER)
        .groupBy("year_month")
        .agg(
            *build_measures("total_flights", "cancelled_flights", "late_flights"),
            *named(
                arr_delay_sum="sum(arr_delay)",
                last_ingestion_time="max(ingestion_time)",
            ),
        )
    )


@query
def airport_reenrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then re-enrich it with the updated airport dimension without reading bronze.

    Returns each resulting row's flight key and airport columns.
    """
    warehouse = build_silver_warehouse(spark, data_dir)
    warehouse.replace(AIRPORTS, load_dimension_from_documents(spark, data_dir))
    reenrich_silver(warehouse, warehouse.read(AIRPORTS))
    return warehouse.read(SILVER).selectExpr(*FLIGHT_KEY, *LOOKUP_COLUMNS)
