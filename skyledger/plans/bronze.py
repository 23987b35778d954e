"""Bronze layer: all raw flight reports, unmodified, with lineage columns.

The table is partitioned by ``load_batch``. Reloading a batch overwrites its partition, which
makes reloads and restarts idempotent.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import quote_literal
from skyledger.plans.flights import FLIGHT_RULES, rewrite_for_raw_columns
from skyledger.queries import query
from skyledger.schema import LINEAGE_COLUMNS, REPORT_COLUMNS
from skyledger.sources import dataset, scratch
from skyledger.sources.flights import landed_years, read_deliveries
from skyledger.sources.warehouse import Table, Warehouse

# Validate every report, since deduplication may hide how many invalid ones a delivery contained.
REPORT_RULES = FLIGHT_RULES | {
    "causes_match": "NOT dq_delay_cause_mismatch",
    "cancel_code_matches": "NOT dq_cancel_code_mismatch",
}

BRONZE = Table(
    "bronze_flights",
    quality="bronze",
    comment="Flight reports as they landed, with their source file and ingestion time",
    partition_by="load_batch",
    rules={name: rewrite_for_raw_columns(rule) for name, rule in REPORT_RULES.items()},
    compression="zstd",
)

_YEAR_BATCH = "year-"


def publish_bronze(
    warehouse: Warehouse,
    raw_reports: DataFrame,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Overwrite the whole bronze table without a shuffle. Each landing year becomes one batch."""
    batch_expr = f"concat('{_YEAR_BATCH}', coalesce(string(folder_year), 'unknown'))"
    df = raw_reports.selectExpr("*", f"{batch_expr} AS load_batch")
    warehouse.replace(BRONZE, df, notes=metadata, rebalance=False)


def load_batch(warehouse: Warehouse, raw_reports: DataFrame, batch_name: str) -> None:
    """Write reports to bronze as ``batch_name``, overwriting any existing batch of that name."""
    df = raw_reports.selectExpr("*", f"{quote_literal(batch_name)} AS load_batch")
    warehouse.replace(BRONZE, df, [batch_name], rebalance=False)


def load_year(warehouse: Warehouse, landing_root: str, year: int) -> None:
    """Load or reload one year from the landing directory, leaving other years untouched."""
    raw_reports = read_deliveries(warehouse.spark, landing_root, year)
    load_batch(warehouse, raw_reports, f"{_YEAR_BATCH}{year}")


def load_pending_years(warehouse: Warehouse, landing_root: str) -> list[int]:
    """Load the landed years that are not yet in bronze, one at a time, and return them."""
    loaded_batches = (
        warehouse.current(BRONZE).partitions if warehouse.exists(BRONZE) else {}
    )
    years = landed_years(warehouse.spark, landing_root)
    pending = [year for year in years if f"{_YEAR_BATCH}{year}" not in loaded_batches]
    for year in pending:
        load_year(warehouse, landing_root, year)
    return pending


@query
def bronze_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw reports into bronze unmodified, with their source file and ingestion time.

    Duplicates and invalid records are kept, so downstream layers can always be rebuilt from bronze.
    Returns the stored rows.
    """
    warehouse = scratch.new_warehouse(spark)
    publish_bronze(warehouse, dataset.reports(spark, data_dir))
    return warehouse.read(BRONZE).selectExpr(*REPORT_COLUMNS, *LINEAGE_COLUMNS)


@query
def scan_other_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a second publisher's files and conform them to the declared schema.

    Returns one row per input row, with nulls for the columns that the publisher omits.
    """
    return dataset.read_extracts(spark, data_dir)
