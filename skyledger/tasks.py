"""Size Spark tasks so that their rows fit in memory, regardless of input size.

A report takes about 20 bytes in Parquet, 128 in a shuffle and 400 in memory. An input split of
Spark's default size therefore holds gigabytes of rows, which every sort spills to disk.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SPLIT_BYTES = 16 * 1024**2
MIN_TASK_ROWS = 100_000

_SHUFFLED_ROW_BYTES = 128
_FILES_PER_SPLIT = 32
_PARTITIONS_PER_SPLIT = 4
_COALESCED_PARTITIONS_PER_SPLIT = 2
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MIN_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionNum"


def tune_parallelism(files: DataFrame) -> DataFrame:
    """Tune split size and shuffle partitions for the report scan ``files``, and return it unchanged.

    These settings are session-scoped and read at execution time, so they are not restored.
    They only ever make tasks smaller, and input that fits in one split changes nothing.
    """
    spark = files.sparkSession
    input_bytes = _file_bytes(files)
    if input_bytes > SPLIT_BYTES:
        limits = {
            _SPLIT_SIZE_SETTING: SPLIT_BYTES,
            "spark.sql.files.openCostInBytes": SPLIT_BYTES // _FILES_PER_SPLIT,
        }
        for name, limit in limits.items():
            spark.conf.set(name, min(_get_conf_bytes(spark, name), limit))
        num_splits = math.ceil(input_bytes / SPLIT_BYTES)
        if _PARTITIONS_PER_SPLIT * num_splits > shuffle_partitions(spark):
            spark.conf.set(
                _INITIAL_PARTITIONS_SETTING, _PARTITIONS_PER_SPLIT * num_splits
            )
        # AQE coalesces partitions by compressed size, which is a poor proxy for memory use.
        min_partitions = (
            spark.conf.get(_MIN_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        if _COALESCED_PARTITIONS_PER_SPLIT * num_splits > int(min_partitions):
            spark.conf.set(
                _MIN_PARTITIONS_SETTING, _COALESCED_PARTITIONS_PER_SPLIT * num_splits
            )
    return files


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Estimate how many full report rows fit in a shuffle partition of the advisory size."""
    advisory_bytes = _get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return max(MIN_TASK_ROWS, advisory_bytes // _SHUFFLED_ROW_BYTES)


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def rewriting(spark: SparkSession, stored: DataFrame) -> Iterator[None]:
    """Temporarily cap the input splits of ``stored`` at about ``rows_per_task`` rows each.

    A partitioned write sorts all rows of a task. A stored flight takes about 12 bytes on disk
    and 750 in that sort, so splits sized for raw reports would spill.
    """
    row_count = stored.count()
    task_rows = rows_per_task(spark)
    limits = {}
    if row_count > task_rows:
        split_bytes = math.ceil(_file_bytes(stored) * task_rows / row_count)
        limits[_SPLIT_SIZE_SETTING] = min(
            _get_conf_bytes(spark, _SPLIT_SIZE_SETTING), split_bytes
        )
    with settings(spark, limits):
        yield


def _file_bytes(files: DataFrame) -> int:
    scans = files._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(setting))
