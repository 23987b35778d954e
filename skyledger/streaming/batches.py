"""Shared streaming utilities: checkpointing, replay detection and an append-only state store."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.latest import (
    WriteLayout,
    latest_per_key,
    filter_newer_than_stored,
)
from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Table, Warehouse, collect_partitions

_UNDATED = "undated"


def start_job(
    name: str,
    warehouse: Warehouse,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that resumes from the warehouse checkpoint saved under ``name``.

    It processes all available files and then stops, unless ``trigger_interval`` is set, for example
    to ``5 minutes``. After a restart, Spark may replay the last batch through ``apply_batch``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A small batch may still span many days, so limit coalescing to write its files in parallel.
        # This only affects the stream's cloned session.
        batch.sparkSession.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k"
        )
        apply_batch(batch, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/_progress/{name}"
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def is_applied(warehouse: Warehouse, table: Table, batch_id: int) -> bool:
    """Return whether a batch is already committed, based on the batch ID of the last write."""
    return warehouse.notes(table).get("batch_id") == batch_id


@dataclass(frozen=True)
class StateStore:
    """Streaming state that tracks the latest row for each ``key``, ordered by ``rank``.

    State is an append-only Parquet folder, partitioned by month and sorted by the ``day`` expression
    so that lookups skip other days. A batch reads only the state from earlier batches, and
    duplicates don't change the latest row, so partial or replayed writes are safe. Within a day,
    rows are shuffled and stored in order of the key columns in ``alike``, which reduces both
    shuffle size and file size: see ``WriteLayout``.
    """

    name: str
    key: Sequence[str]
    rank: Sequence[str]
    day: str
    alike: Sequence[str] = ()

    def absorb(
        self, warehouse: Warehouse, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        """Append the batch's new and updated rows to the state and return them, one per key.

        ``previous`` holds the ranking columns of the superseded row, if there is one.
        The rows are shuffled once, then read back from files clustered by day.
        """
        path = f"{warehouse.root}/_ledgers/{self.name}"
        folder = Folder(warehouse.spark, path)
        day_expr = f"coalesce(string({self.day}), '{_UNDATED}')"
        days = collect_partitions(batch, day_expr)
        affected_partitions = {f"month={day[:7]}" for day in days}
        attempt_id = uuid.uuid4().hex
        metadata_columns = {
            "batch_id": F.lit(batch_id),
            "attempt": F.lit(attempt_id),
            "day": F.expr(day_expr),
            "month": F.expr(f"left({day_expr}, 7)"),
        }
        null_previous = F.when(F.lit(False), F.struct(*self.rank))
        changes = latest_per_key(batch, self.key, self.rank).withColumn(
            "previous", null_previous
        )
        schema = changes.withColumns(metadata_columns).schema

        def read_state() -> DataFrame:
            paths = [
                f"{path}/{name}"
                for name in affected_partitions.intersection(folder.names())
            ]
            return (
                batch.sparkSession.read.schema(schema)
                .option("basePath", path)
                .parquet(*paths)
            )

        if not affected_partitions:
            return changes
        layout = WriteLayout(
            "day", order=("month", "day", *self.alike), alike=self.alike
        )
        incoming = batch.withColumns(
            {name: metadata_columns[name] for name in ("month", "day")}
        )
        if affected_partitions.intersection(folder.names()):
            stored = read_state().filter(
                F.col("day").isin(days) & (F.col("batch_id") < batch_id)
            )
            changes = filter_newer_than_stored(
                incoming, stored, self.key, self.rank, layout
            )
        else:
            latest = latest_per_key(incoming, self.key, self.rank, layout)
            changes = latest.withColumn("previous", null_previous)
        with_metadata = changes.withColumns(
            {name: metadata_columns[name] for name in ("batch_id", "attempt")}
        )
        sorted_changes = with_metadata.sortWithinPartitions(*layout.order)
        sorted_changes.write.mode("append").partitionBy("month").parquet(
            path, compression="zstd"
        )
        return (
            read_state().filter(F.col("attempt") == attempt_id).drop(*metadata_columns)
        )
