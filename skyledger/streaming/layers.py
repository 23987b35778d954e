"""Incrementally update the bronze, silver and gold layers from a stream of deliveries."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.expectations import count_rule_results
from skyledger.operators.joins import fits_broadcast
from skyledger.plans.airports import enrich_with_airports
from skyledger.plans.bronze import load_batch
from skyledger.plans.flights import (
    FLIGHT_RULES,
    REPORT_KEY,
    SERVICE_KEY,
    clean_columns,
    select_dedup_columns,
    recency_order,
)
from skyledger.plans.incremental import update_gold
from skyledger.plans.silver import SILVER
from skyledger.plans.upserts import replace_rows
from skyledger.schema import FLIGHT_KEY
from skyledger.sources.warehouse import Table, Warehouse, collect_partitions
from skyledger.streaming.batches import StateStore, is_applied, start_job

# Streaming rewrites partitions often, so silver uses smaller ones than in the batch jobs.
STREAMED_SILVER = replace(SILVER, partition_by="flight_date")
BATCH_RULE_COUNTS = Table(
    "streamed_rule_counts",
    quality="audit",
    comment="How many reports of each streamed batch passed and failed each quality rule",
    partition_by="batch_id",
)

# Silver drops some raw tie-breaker columns, so the latest reports are also stored in raw form.
_LATEST_REPORT_STATE = StateStore(
    "newest_reports", REPORT_KEY, recency_order(), "flight_date", SERVICE_KEY
)


def ingest_bronze(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append every landed row to bronze exactly once. A replayed batch overwrites its earlier output."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(warehouse, batch_df, f"stream-{batch_id:08d}")

    return start_job("bronze", warehouse, deliveries, append_batch, every)


def upsert_silver(
    warehouse: Warehouse,
    deliveries: DataFrame,
    airports: DataFrame,
    every: str | None = None,
    with_gold: bool = False,
) -> StreamingQuery:
    """Upsert streamed reports into silver, matching a full rebuild regardless of arrival order.

    Per-batch counts for the six quality rules go to a separate audit table. ``with_gold`` also
    rebuilds the gold periods that the batch changed. The batch commits only after that, so an
    interruption between layers leaves nothing stale. The job must be silver's only writer from the
    start, since its state covers only the reports that it has streamed.
    """
    if warehouse.exists(SILVER) and "batch_id" not in warehouse.notes(SILVER):
        raise ValueError(
            f"{SILVER.name} in {warehouse.root} was not built by this stream"
        )
    can_broadcast = fits_broadcast(airports)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_applied(warehouse, SILVER, batch_id):
            counts = count_rule_results(clean_columns(batch_df), FLIGHT_RULES)
            counts = counts.withColumn("batch_id", F.lit(batch_id))
            warehouse.replace(
                BATCH_RULE_COUNTS, counts, [str(batch_id)], rebalance=False
            )
            changes = _LATEST_REPORT_STATE.absorb(warehouse, batch_df, batch_id)
            replace_rows(
                warehouse,
                STREAMED_SILVER,
                collect_partitions(changes, "flight_date"),
                removed_keys=clean_columns(
                    changes.filter("previous IS NOT NULL"), FLIGHT_KEY
                ),
                added=enrich_with_airports(
                    clean_columns(changes), airports, can_broadcast
                ),
                notes={"batch_id": batch_id},
                laid_out=can_broadcast,
            )
        if with_gold:
            update_gold(warehouse)

    return start_job(
        "silver", warehouse, select_dedup_columns(deliveries), upsert_batch, every
    )
