"""Silver layer: one typed, flagged row per flight, enriched with origin and destination airports."""

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.joins import fits_broadcast, split_by_keys
from skyledger.operators.latest import latest_per_key
from skyledger.plans.airports import enrich_with_airports, clean_airports
from skyledger.plans.bronze import BRONZE, publish_bronze
from skyledger.plans.flights import (
    FLIGHT_COLUMNS,
    FLIGHT_RULES,
    latest_flights,
    latest_flights_by_month,
    load_flights,
)
from skyledger.queries import query
from skyledger.schema import FLIGHT_KEY
from skyledger.sources import dataset, scratch
from skyledger.sources.warehouse import Partition, Table, Warehouse

SILVER = Table(
    "silver_flights",
    quality="silver",
    comment="The newest report of each flight, typed, flagged and enriched with its airports",
    partition_by="year_month",
    # Over a third of the columns depend on the route, so sorting by it roughly halves file sizes.
    sort_by=("origin_code", "dest_code"),
    rules=FLIGHT_RULES,
    compression="zstd",
)


def build_silver(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Build silver rows from raw reports and the airport dimension."""
    return enrich_with_airports(latest_flights(reports), airports)


def store_silver(
    warehouse: Warehouse,
    flights: DataFrame,
    airports: DataFrame,
    months: Collection[Partition] | None = None,
    notes: Mapping[str, Any] | None = None,
    laid_out: bool = False,
) -> None:
    """Enrich ``flights`` and overwrite silver, or only the given month partitions.

    A broadcast join preserves partitioning, so rows are rebalanced before the join widens them,
    unless ``laid_out`` indicates that they are already partitioned for writing.
    """
    can_broadcast = fits_broadcast(airports)
    prepared_flights = (
        SILVER.rebalanced(flights) if can_broadcast and not laid_out else flights
    )
    enriched_flights = enrich_with_airports(prepared_flights, airports, can_broadcast)
    warehouse.replace(
        SILVER, enriched_flights, months, notes=notes, rebalance=not can_broadcast
    )


def publish_silver(
    warehouse: Warehouse, airports: DataFrame, notes: Mapping[str, Any] | None = None
) -> None:
    """Rebuild silver from the stored bronze table."""
    flights = latest_flights_by_month(warehouse.read(BRONZE))
    store_silver(warehouse, flights, airports, notes=notes, laid_out=True)


def read_stored_flights(warehouse: Warehouse, laid_out: bool = False) -> DataFrame:
    """Read one row per flight from silver, dropping the airport join's columns and duplicates.

    Set ``laid_out`` to preserve the write partitioning: duplicates are first identified from the
    key columns alone, so the remaining rows are not shuffled.
    """
    flights = warehouse.read(SILVER).selectExpr(*FLIGHT_COLUMNS)
    # Include the month in the key so that filters on it still prune partitions.
    dedup_key = [*FLIGHT_KEY, "year_month"]
    if not laid_out:
        return latest_per_key(flights, dedup_key, ["ingestion_time"])
    duplicate_keys = (
        flights.groupBy(*FLIGHT_KEY).count().filter("count > 1").drop("count")
    )
    candidates, unique_flights = split_by_keys(
        flights, scratch.materialize(duplicate_keys)
    )
    deduplicated = latest_per_key(candidates, dedup_key, ["ingestion_time"])
    return unique_flights.unionByName(SILVER.rebalanced(deduplicated))


def load_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build silver without writing it. ``columns`` prunes columns as in ``load_flights``."""
    airports = clean_airports(spark, data_dir)
    if columns:
        return enrich_with_airports(load_flights(spark, data_dir, *columns), airports)
    return build_silver(dataset.reports(spark, data_dir), airports)


def build_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the silver table built from ``data_dir``."""
    warehouse = scratch.new_warehouse(spark)
    flights = latest_flights_by_month(dataset.reports(spark, data_dir))
    store_silver(warehouse, flights, clean_airports(spark, data_dir), laid_out=True)
    return warehouse


def build_bronze_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with bronze loaded from ``data_dir`` and silver built from it."""
    warehouse = scratch.new_warehouse(spark)
    publish_bronze(warehouse, dataset.reports(spark, data_dir))
    publish_silver(warehouse, clean_airports(spark, data_dir))
    return warehouse


@query
def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write silver from the stored bronze table.

    Returns the written table, with one row per flight and pair of matching airports.
    """
    return build_bronze_silver_warehouse(spark, data_dir).read(SILVER)
