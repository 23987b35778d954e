"""Compact table partitions that have too many files or oversized files."""

import dataclasses
import heapq
import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.expressions import named, quote_literal
from skyledger.sources.warehouse import Partition, Table, Warehouse
from skyledger.tasks import rows_per_task, settings

TARGET_FILE_BYTES = 128 * 1024**2

# Each output file adds a scan to the plan, so stop adding partitions to a write at this many files.
_FILES_PER_WRITE = 256

# Without these, Spark would run all scans in one task and sort each by a constant partition value.
_MERGE_SETTINGS = {
    "spark.sql.unionOutputPartitioning": False,
    "spark.sql.maxConcurrentOutputFileWriters": 2,
}


def get_file_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return row count, file count, and total and max file size per ``partition`` (a string)."""
    totals = named(
        rows="sum(rows)", files="count(*)", bytes="sum(size)", largest_bytes="max(size)"
    )
    return _list_data_files(warehouse, table).groupBy("partition").agg(*totals)


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> set[Partition]:
    """Compact partitions into as few files as the target size allows and return those rewritten.

    Small files are merged without a shuffle. If an output file has too many rows to sort in one
    task, it keeps the sorted runs of its input files. Only partitions with a file larger than the
    target are shuffled.

    Compaction is idempotent: partitions that are already compact are skipped. Readers see the old
    files until the new ones are complete.
    """
    snapshot = warehouse.current(table)
    table = dataclasses.replace(table, partition_by=snapshot.partition_by)
    options = {"notes": snapshot.notes, "rebalance": False, "same_rows": True}
    rewritten, shuffled = set(), set()
    # Merged files compress better, so a partition may need another pass. The loop terminates as
    # each partition is split at most once and every later pass reduces its file count.
    while True:
        files_by_partition = defaultdict(list)
        to_shuffle = {}
        to_merge = {}
        for file in _list_data_files(warehouse, table).collect():
            files_by_partition[file.partition].append(file)
        for partition, files in files_by_partition.items():
            sizes = [file.size for file in files]
            target_count = min(
                math.ceil(sum(sizes) / target_bytes), sum(file.rows for file in files)
            )
            oversized = max(sizes) > 2 * target_bytes and partition not in shuffled
            if len(files) <= target_count and not oversized:
                continue
            if max(sizes) > target_bytes:
                to_shuffle[partition] = target_count
            elif sum(map(len, to_merge.values())) < _FILES_PER_WRITE:
                to_merge[partition] = _group_files_by_size(files, target_count)
        if not to_shuffle and not to_merge:
            return rewritten
        if to_shuffle:
            df = _repartition_for_files(
                warehouse.read(table, to_shuffle),
                _partition(table.partition_by),
                to_shuffle,
            )
            warehouse.replace(table, df, to_shuffle, **options)
        if to_merge:
            with settings(warehouse.spark, _MERGE_SETTINGS):
                df = _merge(warehouse, table, to_merge)
                warehouse.replace(
                    dataclasses.replace(table, sort_by=()), df, to_merge, **options
                )
        shuffled.update(to_shuffle)
        rewritten.update(to_shuffle, to_merge)


def _list_data_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the ``partition``, ``name``, ``size`` and ``rows`` of each data file."""
    df = warehouse.read(table)
    snapshot = warehouse.current(table)
    # An empty partitioned table is not read from files, so it has no file metadata.
    has_files = bool(snapshot.parts)
    return df.groupBy(
        *named(
            partition=_partition(snapshot.partition_by),
            name="_metadata.file_name" if has_files else "string(NULL)",
            size="_metadata.file_size" if has_files else "bigint(NULL)",
        )
    ).agg(*named(rows="count(*)"))


def _group_files_by_size(files: list[Row], num_groups: int) -> list[list[Row]]:
    """Bin-pack files into groups whose total sizes differ by at most the size of one file."""
    groups = [(0, index, []) for index in range(num_groups)]
    for file in sorted(files, key=lambda file: (-file.size, file.name)):
        size, index, members = groups[0]
        members.append(file)
        heapq.heapreplace(groups, (size + file.size, index, members))
    return [members for _, _, members in groups]


def _merge(
    warehouse: Warehouse,
    table: Table,
    groups_by_partition: dict[Partition, list[list[Row]]],
) -> DataFrame:
    """Read the given partitions, coalescing each file group into a single task."""
    max_sort_rows = rows_per_task(warehouse.spark)
    group_dfs = []
    for partition, file_groups in groups_by_partition.items():
        partition_df = warehouse.read(table, [partition])
        for files in file_groups:
            file_names = ", ".join(quote_literal(file.name) for file in files)
            group_df = partition_df.filter(
                f"_metadata.file_name IN ({file_names})"
            ).coalesce(1)
            if table.sort_by and sum(file.rows for file in files) <= max_sort_rows:
                group_df = group_df.sortWithinPartitions(*table.sort_by)
            group_dfs.append(group_df)
    return reduce(DataFrame.union, group_dfs)


def _partition(column: str | None) -> str:
    return f"string({column or 'NULL'})"


def _repartition_for_files(
    df: DataFrame, partition_expr: str, file_counts: dict[Partition, int]
) -> DataFrame:
    """Repartition ``df`` into one task per output file.

    Rows are assigned by a hash of their source file path and row index. This distributes duplicate
    rows evenly and is deterministic across task retries.
    """
    branches, num_tasks = [], 0
    for value, num_files in file_counts.items():
        task_id_expr = f"{num_tasks} + int(pmod(_place, {num_files}))"
        branches.append(
            f"WHEN {partition_expr} <=> {quote_literal(value)} THEN {task_id_expr}"
        )
        num_tasks += num_files
    return (
        df.selectExpr(
            "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS _place"
        )
        .repartitionById(num_tasks, F.expr(f"CASE {' '.join(branches)} END"))
        .drop("_place")
    )
