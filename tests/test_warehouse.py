"""Tests for warehouse overwrites, failure recovery, catalog sync, compaction and scratch storage."""

import itertools
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from skyledger.operators.frames import create_literal_df
from skyledger.plans.compaction import compact, get_file_stats
from skyledger.sources import catalog, scratch
from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Table, Warehouse
from tests.comparison import assert_tables_equal, rewritten_partitions

TABLE = Table(
    "readings", "silver", "Somebody's readings", "part", rules={"small": "value < 3"}
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "part string, value int")


def read_from_catalog(warehouse):
    return warehouse.spark.table(warehouse.catalog_name(TABLE.name)).select(
        "part", "value"
    )


def test_replace_overwrites_only_specified_partitions(warehouse, rows):
    first_commit = warehouse.replace(
        TABLE, rows(("a", 1), ("b/c=%", 2), (None, 3), ("01", 4))
    )
    snapshot_df = warehouse.read(TABLE)
    second_commit = warehouse.replace(TABLE, rows((None, 5)), [None, "a"])

    assert set(warehouse.read(TABLE).collect()) == {("b/c=%", 2), ("01", 4), (None, 5)}
    assert warehouse.read(TABLE, ["b/c=%"]).collect() == [("b/c=%", 2)]
    assert second_commit.partitions["01"] == first_commit.partitions["01"]
    assert rewritten_partitions(first_commit, second_commit) == {None, "a"}
    assert_tables_equal(read_from_catalog(warehouse), warehouse.read(TABLE))
    assert snapshot_df.count() == 4


def test_catalog_is_synced_after_each_write(spark, warehouse, rows):
    table_name = warehouse.catalog_name(TABLE.name)
    warehouse.replace(TABLE, rows(("a", 1)))
    assert spark.table(table_name).count() == 1
    warehouse.replace(TABLE, rows(("b/c=%", 2), (None, 3)))

    assert set(spark.table(table_name).select("part", "value").collect()) == {
        ("b/c=%", 2),
        (None, 3),
    }
    assert spark.catalog.getTable(table_name).description == TABLE.comment
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())["quality"]
        == "silver"
    )


def test_unpartitioned_catalog_table_has_no_extra_columns(spark, warehouse, rows):
    for value in (1, 2):
        warehouse.replace(TABLE.unpartitioned(), rows(("a", value)))
        assert spark.table(warehouse.catalog_name(TABLE.name)).collect() == [
            ("a", value)
        ]


def test_tables_can_be_reopened_in_new_catalog_database(spark, tmp_path, rows):
    root = str(tmp_path / "a folder with spaces")
    Warehouse(spark, root).replace(TABLE, rows(("a", 1), ("a", 3), ("a", None)))
    reopened = Warehouse(spark, root, "reopened")
    assert reopened.read(TABLE).count() == read_from_catalog(reopened).count() == 3
    reopened.replace(TABLE, rows(("b", 2)), ["b"])
    assert reopened.rule_counts(TABLE) == {"small": (2, 2)}


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    warehouse.replace(TABLE, rows(("a", 1), ("b", 2)))
    failing_df = warehouse.read(TABLE).filter(
        "if(value = 2, raise_error('stop'), true)"
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.replace(TABLE, failing_df, rebalance=False)
    with pytest.raises(ValueError, match="outside the given partitions"):
        warehouse.replace(TABLE, rows(("b", 7)), ["a"])
    with pytest.raises(ValueError, match="stored layout"):
        warehouse.replace(TABLE, rows(("a", 7)).drop("value"), ["a"])
    with pytest.raises(ValueError, match="of this layout"):
        warehouse.replace(TABLE, rows(("a", 7)).withColumnRenamed("value", "other"))
    assert sorted(warehouse.read(TABLE).collect()) == [("a", 1), ("b", 2)]


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, rows):
    warehouse.replace(replace(TABLE, name="other"), rows(("a", 1)))
    table_name = warehouse.catalog_name(TABLE.name)
    rows(("theirs", 1)).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace(TABLE, rows(("ours", 2)))
    assert spark.table(table_name).collect() == [("theirs", 1)]
    assert not warehouse.exists(TABLE)


def inject_failure_at(step, monkeypatch):
    """Fail at the given zero-based step, counting data writes, renames and catalog changes."""
    step_counter = itertools.count()

    def wrap_with_failure(func):
        def wrapper(*args):
            if next(step_counter) == step:
                raise InterruptedError
            return func(*args)

        return wrapper

    for cls, method_name in [
        (Warehouse, "_write"),
        (Folder, "rename"),
        (catalog.CatalogTable, "_alter"),
    ]:
        monkeypatch.setattr(
            cls, method_name, wrap_with_failure(getattr(cls, method_name))
        )


@pytest.mark.parametrize("step", range(7))
def test_interrupted_replace_preserves_committed_data(
    spark, warehouse, rows, monkeypatch, step
):
    old_rows = {("a", 1), (None, 1), ("gone", 1)}
    new_rows = {("a", 2), (None, 2), ("added", 2)}
    warehouse.replace(TABLE, rows(*old_rows))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at(step, patch)
        warehouse.replace(TABLE, rows(*new_rows))
    committed_rows = old_rows if step < 2 else new_rows

    catalog_rows = read_from_catalog(warehouse).collect()
    assert set(catalog_rows) <= old_rows | committed_rows
    assert (
        len(dict(catalog_rows)) == len(catalog_rows)
        and {"a", None} <= dict(catalog_rows).keys()
    )
    restarted = Warehouse(spark, warehouse.root, warehouse.database)
    assert set(restarted.read(TABLE).collect()) == committed_rows
    assert set(read_from_catalog(restarted).collect()) == committed_rows


@pytest.mark.parametrize("step", range(5))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch, step
):
    original_df = spark.range(0, 8, 1, 2).selectExpr(
        "string(id % 2) AS part", "int(id) AS value"
    )
    warehouse.replace(TABLE, original_df, rebalance=False)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at(step, patch)
        compact(warehouse, TABLE)
    assert_tables_equal(read_from_catalog(warehouse), original_df)
    assert_tables_equal(warehouse.read(TABLE), original_df)


def test_catalog_sync_registers_only_new_partition(warehouse, rows, monkeypatch):
    warehouse.replace(TABLE, rows(("a", 1), ("b", 1)))
    changes = []
    monkeypatch.setattr(
        catalog.CatalogTable, "_alter", lambda _, __, change: changes.append(change)
    )
    warehouse.replace(TABLE, rows(("c", 1)), ["c"])
    assert (
        " ".join(changes).count("PARTITION") == 1
        and "ADD PARTITION (part = 'c')" in changes[0]
    )


def test_replace_supports_other_hadoop_file_systems(spark, tmp_path, rows):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lab.link./mount", tmp_path.as_uri()
    )
    warehouse = Warehouse(spark, "viewfs://lab/mount/tables")
    for value in (1, 2):
        warehouse.replace(TABLE, rows(("a", value)))
        assert warehouse.read(TABLE).collect() == [("a", value)]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match=TABLE.name):
        warehouse.read(TABLE)


@pytest.mark.parametrize(
    "table", [TABLE, TABLE.unpartitioned()], ids=["partitioned", "flat"]
)
def test_compaction_preserves_rows_and_meets_target_file_size(spark, warehouse, table):
    target_bytes = 200_000
    partition_expr = (
        "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN 'small' ELSE 'large' END AS part"
    )
    original_df = spark.range(0, 20_000, 1, 24).selectExpr(
        partition_expr, "1 value", "md5(string(id)) pad"
    )
    warehouse.replace(table, original_df, rebalance=False)

    assert compact(warehouse, table, target_bytes)
    assert_tables_equal(warehouse.read(table), original_df)
    for stats in get_file_stats(warehouse, table).collect():
        assert stats.largest_bytes <= 2 * target_bytes
        assert (
            stats.files == 1 if stats.bytes < target_bytes / 2 else 1 < stats.files < 6
        )
    assert compact(warehouse, table, target_bytes) == set()
    assert compact(warehouse, table, target_bytes // 4)
    assert all(
        row.largest_bytes <= target_bytes // 2
        for row in get_file_stats(warehouse, table).collect()
    )


def test_compaction_writes_one_file_when_merged_data_fits_target(spark, warehouse):
    small_files_df = spark.range(0, 40, 1, 40).selectExpr("'a' AS part", "1 AS value")
    warehouse.replace(TABLE, small_files_df, rebalance=False)
    assert get_file_stats(warehouse, TABLE).first().bytes > 3 * 4000
    compact(warehouse, TABLE, 4000)
    assert get_file_stats(warehouse, TABLE).select("rows", "files").collect() == [
        (40, 1)
    ]


def test_compacting_empty_table_is_noop(warehouse, rows):
    warehouse.replace(TABLE, rows())
    assert compact(warehouse, TABLE) == set()


def test_materialize_writes_to_shared_folder(spark):
    [path] = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert Path(urlparse(path).path).is_relative_to(
        urlparse(scratch.shared_folder(spark)).path
    )


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(0, 1, 1, 1))
    assert checkpointer.store(first_df.selectExpr("id + 1")).collect() == [(1,)]
    assert not Path(urlparse(first_df.inputFiles()[0]).path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
