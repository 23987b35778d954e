"""Global row numbers without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import create_literal_df, unique_column_name
from skyledger.sources.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row position, below the partition ID.
_POSITION_BITS = 33


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a consecutive zero-based row index ordered by ``order_by``.

    Rows are range-partitioned, sorted and materialized with their position in the partition. Only
    the partition sizes are collected. Ties are distributed by source partition ID, so even a table
    of identical rows does not end up in a single task.
    """
    id_col = unique_column_name(df, "mark")
    offset_col = unique_column_name(df, "shift")
    sorted_df = materialize(
        df.withColumn(id_col, F.spark_partition_id())
        .repartitionByRange(*order_by, id_col)
        .sortWithinPartitions(*order_by)
        .withColumn(id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_col, _POSITION_BITS)
    offsets, preceding_rows = [], 0
    for index, row_count in sorted(sorted_df.groupBy(partition_id).count().collect()):
        offsets.append((index, preceding_rows - (index << _POSITION_BITS)))
        preceding_rows += row_count
    lookup = create_literal_df(df.sparkSession, offsets, "partition long, amount long")
    lookup = F.broadcast(lookup.select(F.struct("*").alias(offset_col)))
    return (
        sorted_df.join(lookup, partition_id == F.col(offset_col)["partition"])
        .withColumn(index_col, F.col(id_col) + F.col(offset_col)["amount"])
        .drop(id_col, offset_col)
    )
