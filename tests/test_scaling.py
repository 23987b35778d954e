"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest

from skyledger.analytics.passengers import find_replacement_flights
from skyledger.operators import joins
from skyledger.plans.airports import clean_airports
from skyledger.plans.flights import dedup_latest, latest_flights, load_flights
from skyledger.plans.gold import AIRPORT_PERFORMANCE, publish_gold
from skyledger.plans.incremental import merge_into_silver
from skyledger.plans.silver import (
    SILVER,
    load_silver,
    store_silver,
    read_stored_flights,
)
from skyledger.queries import all_queries
from skyledger.sources import dataset
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse
from tests.comparison import assert_tables_equal
from tests.samples import flights_frame, report, reports_frame

QUERIES = all_queries()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def walk_plan(plan):
    """Yield every node of a physical plan, including those inside AQE query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from walk_plan(plan.children().apply(index))


def find_plan_nodes(df, prefix):
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName().startswith(prefix)]


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame passed to the writer for each table, keyed by table name."""
    written_dfs, original_write = {}, Warehouse._write

    def capture_write(self, table, df, write_id):
        written_dfs[table.name] = df
        return original_write(self, table, df, write_id)

    monkeypatch.setattr(Warehouse, "_write", capture_write)
    return written_dfs


def test_silver_uses_one_shuffle_for_deduplication_and_file_sizing(
    spark, small_dir, written
):
    QUERIES["silver_flights"](spark, small_dir)
    shuffles = find_plan_nodes(written[SILVER.name], "Exchange")
    shuffle_origins = [shuffle.shuffleOrigin().toString() for shuffle in shuffles]
    assert shuffle_origins == ["REBALANCE_PARTITIONS_BY_COL"]
    assert "Join" not in shuffles[0].toString()
    assert len(find_plan_nodes(written[SILVER.name], "BroadcastHashJoin")) == 2


def test_merge_does_not_shuffle_unchanged_rows_and_gold_scans_silver_once(
    spark, small_dir, warehouse, written
):
    airports_df = clean_airports(spark, small_dir)
    store_silver(warehouse, dedup_latest(spark, small_dir), airports_df)
    merge_into_silver(warehouse, dataset.updates(spark, small_dir), airports_df)
    [shuffle] = find_plan_nodes(written[SILVER.name], "Exchange")
    assert (
        "LeftAnti" in get_executed_plan(written[SILVER.name])
        and "LeftAnti" not in shuffle.toString()
    )
    publish_gold(warehouse, AIRPORT_PERFORMANCE)
    assert len(find_plan_nodes(written[AIRPORT_PERFORMANCE.name], "Scan")) == 1


def test_skewed_route_has_one_window_input_row_per_minute(spark):
    reports = [
        report(n, crsdeptime=900 + n % 3, cancelled=int(n < 3)) for n in range(3000)
    ]
    replacements_df = find_replacement_flights(
        materialize(flights_frame(spark, reports))
    )
    actual = {row.flight_number: row[-2:] for row in replacements_df.collect()}
    assert actual == {0: (4, 1), 1: (5, 1), 2: (None, None)}
    for window in find_plan_nodes(replacements_df, "Window"):
        input_shuffle = next(
            node for node in walk_plan(window) if node.nodeName() == "Exchange"
        )
        assert input_shuffle.metrics().apply("shuffleRecordsWritten").value() <= 3


def test_large_airport_lookup_is_not_broadcast(
    spark, small_dir, warehouse, monkeypatch
):
    expected_df = load_silver(spark, small_dir)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    assert "Broadcast" not in get_executed_plan(load_silver(spark, small_dir))
    store_silver(
        warehouse, dedup_latest(spark, small_dir), clean_airports(spark, small_dir)
    )
    assert_tables_equal(warehouse.read(SILVER), expected_df)


def test_silver_has_one_sorted_file_per_month_and_supports_partition_pruning(
    spark, small_dir, warehouse
):
    store_silver(
        warehouse, dedup_latest(spark, small_dir), clean_airports(spark, small_dir)
    )
    assert len(warehouse.read(SILVER).inputFiles()) == len(
        warehouse.current(SILVER).partitions
    )
    routes = (
        warehouse.read(SILVER, ["2022-07"]).select(*SILVER.sort_by).dropna().collect()
    )
    assert routes == sorted(routes)
    month_df = read_stored_flights(warehouse).where("year_month = '2022-07'")
    assert month_df.collect()
    [scan] = find_plan_nodes(month_df, "Scan")
    assert scan.metrics().apply("numFiles").value() == 1


def test_hot_key_is_deduplicated_before_shuffle(spark):
    single_report_df = reports_frame(spark, [report()]).coalesce(1)
    duplicates_df = single_report_df.selectExpr(
        "*", "explode(sequence(1, 50000)) AS copy"
    ).repartition(4, "copy")
    flights_df = latest_flights(duplicates_df)
    assert len(flights_df.collect()) == 1
    shuffles = find_plan_nodes(flights_df, "Exchange")
    assert [s.metrics().apply("shuffleRecordsWritten").value() for s in shuffles] == [
        4,
        50000,
    ]


def test_scan_prunes_columns_not_needed_for_tiebreaking(spark, small_dir):
    [scan] = find_plan_nodes(load_flights(spark, small_dir, "dep_delay"), "Scan")
    scanned_cols = list(scan.requiredSchema().fieldNames())
    assert "deptime" in scanned_cols
    assert "depdelayminutes" not in scanned_cols


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if ".analytics." in query.__module__],
)
def test_analytics_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert not re.findall(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["missed_connections", "departure_congestion"])
def test_flights_in_time_range_are_counted_without_join(spark, small_dir, name):
    assert "Join" not in get_executed_plan(QUERIES[name](spark, small_dir))
