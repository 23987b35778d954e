"""End-to-end pipeline runs, from landing files to gold, and their data quality log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import quote_literal
from skyledger.operators.frames import create_literal_df
from skyledger.plans.airports import build_airport_dimension, clean_airports
from skyledger.plans.bronze import BRONZE, load_batch, publish_bronze
from skyledger.plans.gold import GOLD_TABLES, GoldTable, publish_gold
from skyledger.plans.incremental import merge_into_silver, update_gold
from skyledger.plans.silver import SILVER, publish_silver
from skyledger.queries import query
from skyledger.session import map_concurrently
from skyledger.sources import dataset, scratch
from skyledger.sources.airports import read_airport_list
from skyledger.sources.flights import read_deliveries
from skyledger.sources.warehouse import Table, Warehouse

LAYERS = (BRONZE, SILVER, *GOLD_TABLES)

QUALITY_LOG = Table(
    "quality_log",
    quality="audit",
    comment="How many rows of each table passed and failed each of its rules after each run",
    partition_by="run_number",
)


def refresh(
    warehouse: Warehouse,
    flights_path: str,
    airports_path: str,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all six tables, each from its upstream layer, and return the quality log entry.

    ``airports_path`` points to Parquet or multi-line JSON. An interrupted run is safe to retry;
    with the same ``run_id``, tables that were already completed are skipped.
    """
    spark = warehouse.spark
    notes = {"run_id": run_id}

    def is_pending(table: Table) -> bool:
        return run_id is None or warehouse.notes(table).get("run_id") != run_id

    airports = build_airport_dimension(read_airport_list(spark, airports_path))
    needs_rebuild = is_pending(BRONZE)
    if needs_rebuild:
        publish_bronze(warehouse, read_deliveries(spark, flights_path), notes)
    needs_rebuild = needs_rebuild or is_pending(SILVER)
    if needs_rebuild:
        publish_silver(warehouse, airports, notes)
    pending_gold = [
        table for table in GOLD_TABLES if needs_rebuild or is_pending(table)
    ]
    map_concurrently(
        spark, lambda table: publish_gold(warehouse, table, notes), pending_gold
    )
    return log_run(warehouse, run_id)


def ingest_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, airports: DataFrame, batch: str
) -> DataFrame:
    """Load new deliveries into all layers and return the log entry. Reuse ``batch`` on retry."""
    load_batch(warehouse, deliveries, batch)
    merge_into_silver(warehouse, warehouse.read(BRONZE, [batch]), airports)
    update_gold(warehouse)
    return log_run(warehouse, batch)


def log_run(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Log the rule counts of all six tables under the next run number and return them.

    Counts are recorded per partition at write time, so they cover whole tables without a scan. If
    the latest entry has the same ``run_id``, the run is treated as a retry and overwrites it.
    """
    run_number = (
        len(warehouse.current(QUALITY_LOG).parts)
        if warehouse.exists(QUALITY_LOG)
        else 0
    )
    if run_id is None or warehouse.notes(QUALITY_LOG).get("run_id") != run_id:
        run_number += 1
    counts = [
        (run_number, table.name, rule, *outcomes)
        for table in LAYERS
        if warehouse.exists(table)
        for rule, outcomes in warehouse.rule_counts(table).items()
    ]
    schema = (
        "run_number int, table_name string, rule string, passed bigint, failed bigint"
    )
    entry = create_literal_df(warehouse.spark, counts, schema).coalesce(1)
    warehouse.replace(
        QUALITY_LOG, entry, [str(run_number)], notes={"run_id": run_id}, rebalance=False
    )
    return entry


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return the quality tag, row count and flights covered for each of the six stored tables."""

    def describe_table(table: Table) -> DataFrame:
        flights_expr = table.flights_column if isinstance(table, GoldTable) else "1"
        return warehouse.read(table).selectExpr(
            f"{quote_literal(table.name)} AS table_name",
            f"{quote_literal(warehouse.current(table).quality)} AS quality",
            "count(*) AS row_count",
            f"coalesce(sum({flights_expr}), 0) AS flights_covered",
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(warehouse.spark, describe_table, LAYERS)
    )


def build_full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with all six tables built from ``data_dir``."""
    warehouse = scratch.new_warehouse(spark)
    paths = [
        dataset.table_path(data_dir, name) for name in ("flight_reports", "airports")
    ]
    refresh(warehouse, *paths)
    return warehouse


@query
def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in a new warehouse.

    Returns one row for each of the six tables, with its row count and the number of flights it
    covers, to make data loss between layers easy to spot.
    """
    return describe_layers(build_full_warehouse(spark, data_dir))


@query
def layer_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh followed by an incremental load, and return the log of both runs.

    Returns one row per run, table and rule, with pass and fail counts for the whole table.
    """
    warehouse = build_full_warehouse(spark, data_dir)
    updates = dataset.updates(spark, data_dir)
    ingest_deliveries(warehouse, updates, clean_airports(spark, data_dir), "updates")
    return warehouse.read(QUALITY_LOG)
