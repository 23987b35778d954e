"""Deduplicate rows, keeping the latest for each key."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import named
from skyledger.operators.joins import prefilter_by_keys
from skyledger.tasks import rows_per_task

# Number of hash buckets per partition used to detect skewed keys.
_BUCKETS = 256

# Use far more shuffle partitions (slots) than tasks to limit hash collisions between partition
# splits. Adaptive execution then coalesces the small ones.
_SLOTS_PER_TASK = 16
_MIN_SLOTS = 200


class WriteLayout(NamedTuple):
    """Partitioning and sort order for a write. Every column here must be determined by the key.

    Each ``partition``, such as a month, goes to one task, or to several if it is large. Rows with
    the same ``together`` values (default: the key) share a task. Each task is sorted by ``order``.

    Rows with the same ``alike`` values have many other values in common. They are clustered before
    the shuffle to improve compression, which covers only a few dozen rows at a time.
    """

    partition: str
    order: Sequence[str]
    together: Sequence[str] = ()
    alike: Sequence[str] = ()


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    layout: WriteLayout | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, ranking nulls lowest. Null keys are equal.

    Spark plans a filter on the first row number as a group limit on both sides of the shuffle.
    Each map task therefore sends one row per key, however many duplicates of a hot key it reads.

    With a ``layout``, the keys are counted first, and then a single shuffle both co-locates each
    key's rows and applies the layout. A second shuffle is only needed for skewed keys.
    """
    if layout:
        df, key = _repartition_for_layout(df, key, order_by, layout)
    ranked = df.selectExpr(
        "*", f"row_number() OVER ({_window_spec(key, order_by)}) AS _recency"
    )
    return ranked.filter("_recency = 1").drop("_recency", "_piece")


def filter_newer_than_stored(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    layout: WriteLayout | None = None,
) -> DataFrame:
    """Return each key's latest incoming row if it is newer than ``stored`` by ``order_by``.

    ``previous`` holds those columns from the latest stored row, and is null for a new key. Only
    stored rows that may match an incoming key are shuffled. Both sides need any ``layout`` columns.
    """
    layout_cols = [layout.partition, *layout.order] if layout else []
    projected = stored.select(*dict.fromkeys([*key, *order_by, *layout_cols]))
    stored_matches = prefilter_by_keys(projected, incoming.select(*key)).selectExpr(
        "*", "true AS _stored"
    )
    combined = incoming.selectExpr("*", "false AS _stored").unionByName(
        stored_matches, allowMissingColumns=True
    )
    if layout:
        combined, key = _repartition_for_layout(
            combined, key, order_by, layout, keep_apart=["_stored"]
        )
    else:
        combined = latest_per_key(combined, [*key, "_stored"], order_by)
    window = _window_spec(key, [*order_by, "_stored"])
    previous = f"""first(if(_stored, struct({", ".join(order_by)}), NULL), true)
        OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    return (
        combined.selectExpr(
            "*", f"row_number() OVER ({window}) AS _recency", f"{previous} AS previous"
        )
        .filter("_recency = 1 AND NOT _stored")
        .select(*incoming.columns, "previous")
    )


def _window_spec(key: Sequence[str], order_by: Sequence[str]) -> str:
    order_clause = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return f"PARTITION BY {', '.join(key)} ORDER BY {order_clause}"


def _clustering_key(columns: Sequence[str]) -> Column:
    """Pack the hashes of ``columns``, in order, into one bigint that Spark can radix-sort."""
    bits = 63 // len(columns)
    sort_key = F.lit(0).cast("bigint")
    for column in columns:
        sort_key = F.shiftleft(sort_key, bits) + F.shiftrightunsigned(
            F.xxhash64(column), 64 - bits
        )
    return sort_key


def _repartition_for_layout(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    layout: WriteLayout,
    keep_apart: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` repartitioned for ``layout``, and a window key that avoids another shuffle."""
    key_hash = F.xxhash64(*(layout.together or key))
    partition = F.expr(f"coalesce(string({layout.partition}), '')")
    partition_stats = (
        df.groupBy(partition.alias("partition"), F.pmod(key_hash, F.lit(_BUCKETS)))
        .count()
        .groupBy("partition")
        .agg(*named(rows="sum(count)", fullest="max(count)"))
        .collect()
    )
    task_rows = rows_per_task(df.sparkSession)
    if any(
        stats.fullest > task_rows + 2 * stats.rows / _BUCKETS
        for stats in partition_stats
    ):
        df = latest_per_key(df, [*key, *keep_apart], order_by)

    partitions_by_split_count = defaultdict(list)
    for stats in partition_stats:
        if stats.rows > task_rows:
            partitions_by_split_count[math.ceil(stats.rows / task_rows)].append(
                stats.partition
            )
    num_splits = F.lit(1)
    for count, partitions in partitions_by_split_count.items():
        num_splits = F.when(partition.isin(partitions), count).otherwise(num_splits)
    num_partitions = max(
        _MIN_SLOTS,
        _SLOTS_PER_TASK * sum(stats.rows for stats in partition_stats) // task_rows,
    )
    if layout.alike:
        df = df.sortWithinPartitions(_clustering_key(layout.alike))
    salted = df.withColumn("_piece", F.pmod(key_hash, num_splits))
    window_key = dict.fromkeys([*layout.order, layout.partition, *key, "_piece"])
    return salted.hint("rebalance", num_partitions, layout.partition, "_piece"), list(
        window_key
    )
