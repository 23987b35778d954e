"""Tests for shuffle volume and per-task data size."""

import random
from contextlib import contextmanager
from itertools import takewhile

import pytest

from skyledger import tasks
from skyledger.analytics.passengers import count_connections
from skyledger.operators import joins
from skyledger.operators.latest import (
    WriteLayout,
    latest_per_key,
    filter_newer_than_stored,
)
from skyledger.plans.bronze import BRONZE
from skyledger.plans.compaction import compact
from skyledger.plans.corrections import find_most_superseding_delivery
from skyledger.plans.incremental import merge_into_silver
from skyledger.plans.refresh import build_full_warehouse
from skyledger.plans.silver import SILVER, store_silver
from skyledger.quality.rules import ACCEPTED, quarantine
from skyledger.queries import all_queries
from skyledger.sources.flights import stream_deliveries
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.streaming.layers import upsert_silver
from tests import samples
from tests.comparison import assert_tables_equal

FLIGHTS = 1200
PADDING = 4000


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with the Spark stages run inside the block."""

    def get_recent_stages():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return (stages.apply(index) for index in range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in get_recent_stages()), -1)
    captured_stages = []
    yield captured_stages
    captured_stages.extend(
        takewhile(lambda stage: stage.stageId() > last_stage_id, get_recent_stages())
    )


def shuffle_amplification(stages) -> float:
    return sum(stage.shuffleWriteBytes() for stage in stages) / (FLIGHTS * PADDING)


def padded_reports(count=FLIGHTS, **values):
    """Generate synthetic reports dominated by random padding that shuffle compression cannot shrink."""
    rng = random.Random(count)
    return [
        samples.report(
            n, iata_code_reporting_airline=rng.randbytes(PADDING // 2).hex(), **values
        )
        for n in range(count)
    ]


def timetable_reports(days, num_routes=30):
    """Generate synthetic reports round-robin across routes, each with a long random city name."""
    rng = random.Random(num_routes)
    cities = [rng.randbytes(PADDING // 2).hex() for _ in range(num_routes)]
    return [
        samples.report(
            n,
            flightdate=f"2021-01-{1 + n * days // FLIGHTS:02d}",
            origin=f"A{n % num_routes}",
            origincityname=cities[n % num_routes],
        )
        for n in range(FLIGHTS)
    ]


def test_small_files_are_compacted_in_parallel_without_shuffle(spark, warehouse):
    table = Table(
        "padded", "silver", "Padded reports", partition_by="part", sort_by=("number",)
    )
    df = samples.reports_frame(spark, padded_reports()).selectExpr(
        "flight_number_reporting_airline AS number",
        "iata_code_reporting_airline",
        "flight_number_reporting_airline % 3 AS part",
    )
    warehouse.replace(table, df.repartition(6), rebalance=False)
    with stages_of(spark) as stages:
        assert compact(warehouse, table) == {"0", "1", "2"}
    assert shuffle_amplification(stages) < 0.1
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [3]
    assert [row.number for row in warehouse.read(table, ["0"]).collect()] == [
        *range(0, FLIGHTS, 3)
    ]
    assert_tables_equal(warehouse.read(table), df)


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory):
    later_delivery = {
        "file_name": "later.parquet",
        "landed_at": samples.utc(2021, 3, 1),
    }
    return samples.write_folder(
        tmp_path_factory.mktemp("padded"),
        # The malformed airport code is synthetic test data.
        flight_reports=padded_reports()
        + padded_reports(60, origin="atl", **later_delivery),
        flight_updates=padded_reports(60, **later_delivery),
        airports=[samples.airport("ATL"), samples.airport("LAX")],
    )


@pytest.mark.parametrize(
    "name",
    [
        "silver_upsert",
        "layer_quality_log",
        "airport_reenrichment",
        "report_repair_replay",
        "gold_incremental_refresh",
        "flight_star_schema",
        "delivery_withdrawal",
        "layer_reconciliation",
        "silver_flights",
        "full_refresh",
        "quarantine_flights",
    ],
)
def test_full_rows_are_shuffled_once(spark, padded_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    with stages_of(spark) as stages:
        all_queries()[name](spark, padded_dir).collect()
    assert 0.9 < shuffle_amplification(stages) < 1.5


@pytest.mark.parametrize("limit", [100, 10_000], ids=["full filter", "roomy filter"])
def test_joins_are_exact_when_keys_exceed_broadcast_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    left_df = spark.range(6000).selectExpr("nullif(id div 2, 0) AS key", "id")
    right_df = spark.range(1000).selectExpr(
        "int(nullif(id div 2 * 5, 0)) AS key", "id AS remark"
    )
    assert_tables_equal(
        joins.sparse_left_join(left_df, right_df, ["key"]),
        joins.null_safe_join(left_df, right_df, ["key"], "left"),
    )
    assert_tables_equal(
        joins.filter_by_keys(left_df, right_df.select("key")),
        joins.null_safe_join(left_df, right_df, ["key"], "semi"),
    )


def test_write_layout_splits_large_partitions_and_deduplicates_hot_keys_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "MIN_TASK_ROWS", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = session.range(0, 20_000, 1, 4).selectExpr(
        "if(id < 8000, id, NULL) AS key", "id"
    )
    df = df.selectExpr("*", "key < 10 AS part")
    layout = WriteLayout("part", order=["part"])
    with stages_of(spark) as stages:
        latest_df = latest_per_key(df, ["key"], ["id"], layout)
        rows = latest_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row.id for row in rows) == [*range(8000), 19_999]
    assert len({row.task for row in rows if row.part}) == 1
    assert len({row.task for row in rows if row.part is False}) > 4
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 8004

    stored_df = df.filter("id NOT IN (5, 19999)")
    changes_df = filter_newer_than_stored(df, stored_df, ["key"], ["id"], layout)
    assert set(changes_df.select("id", "previous.id").collect()) == {
        (5, None),
        (19_999, 19_998),
    }


@pytest.mark.parametrize("with_gold", [False, True])
def test_stream_shuffles_full_rows_once(
    spark, warehouse, tmp_path, monkeypatch, with_gold
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    airports_df = samples.airports_frame(spark, [samples.airport("ATL")])
    batches = [padded_reports(), padded_reports(60, landed_at=samples.utc(2021, 3, 1))]
    with stages_of(spark) as stages:
        for batch_id, reports in enumerate(batches):
            samples.write_delivery(tmp_path / "landing", str(batch_id), reports)
            deliveries_df = stream_deliveries(spark, str(tmp_path / "landing"))
            upsert_silver(
                warehouse, deliveries_df, airports_df, with_gold=with_gold
            ).awaitTermination()
    assert 0.9 < shuffle_amplification(stages) < 1.5


@pytest.mark.parametrize(
    "name",
    [
        "cancellation_risk",
        "late_arrival_risk",
        "arrival_delay_estimate",
        "aircraft_turnarounds",
    ],
)
def test_larger_input_increases_task_count_not_task_size(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tasks, "SPLIT_BYTES", 100 * PADDING)
    reports = padded_reports()
    for start in range(0, FLIGHTS, 50):
        samples.write_delivery(
            tmp_path / "flight_reports.parquet", str(start), reports[start : start + 50]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    with stages_of(spark) as stages:
        all_queries()[name](session, str(tmp_path)).collect()
    assert (
        0
        < max(stage.inputRecords() / max(stage.numTasks(), 1) for stage in stages)
        <= 100
    )
    assert tasks.shuffle_partitions(session) >= FLIGHTS / 25


def test_backfill_shuffles_target_year_once(spark, padded_dir):
    with stages_of(spark) as stages:
        all_queries()["year_backfill"](spark, padded_dir, year=2021).collect()
    # One full shuffle builds silver; the backfill adds another as all flights are in the target year.
    assert 1.9 < shuffle_amplification(stages) < 2.5


def test_connection_events_are_replicated_for_other_endpoint_after_shuffle(spark):
    reports = [samples.report(n, origin=f"A{n}", dest=f"B{n}") for n in range(100)]
    with stages_of(spark) as stages:
        count_connections(samples.flights_frame(spark, reports)).collect()
    # Three records per flight: one departure, and an arrival whose layover spans two time buckets.
    assert max(stage.shuffleWriteRecords() for stage in stages) == 3 * len(reports)


def test_stream_shuffle_compresses_repeated_route_values(spark, warehouse, tmp_path):
    samples.write_delivery(tmp_path / "landing", "first", timetable_reports(days=2))
    deliveries_df = stream_deliveries(spark, str(tmp_path / "landing"))
    airports_df = samples.airports_frame(spark, [samples.airport("LAX")])
    with stages_of(spark) as stages:
        upsert_silver(warehouse, deliveries_df, airports_df).awaitTermination()
    assert shuffle_amplification(stages) < 0.4
    assert warehouse.read(SILVER).count() == FLIGHTS


@pytest.fixture
def year_of_silver(spark, tmp_path, monkeypatch):
    """Return a warehouse with twelve task-sized monthly partitions that together fit one input split."""
    session = spark.newSession()
    warehouse = Warehouse(session, str(tmp_path / "year"))
    reports = [
        samples.report(n, flightdate=f"2021-{1 + n % 12:02d}-03")
        for n in range(FLIGHTS)
    ]
    airports_df = samples.airports_frame(session, [samples.airport("ATL")])
    store_silver(warehouse, samples.flights_frame(session, reports), airports_df)
    monkeypatch.setattr(tasks, "MIN_TASK_ROWS", FLIGHTS // 12)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "12k")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return warehouse


def count_write_tasks(stages) -> int:
    """Return the task count of the stage that wrote the most rows."""
    return max(stages, key=lambda stage: stage.outputRecords()).numTasks()


def test_merge_sizes_tasks_by_stored_row_count_not_bytes(spark, year_of_silver):
    session = year_of_silver.spark
    original_split_size = session.conf.get("spark.sql.files.maxPartitionBytes")
    new_reports = [
        samples.report(-1, flightdate=f"2021-{month:02d}-03") for month in range(1, 13)
    ]
    airports_df = samples.airports_frame(session, [samples.airport("ATL")])
    with stages_of(spark) as stages:
        merge_into_silver(
            year_of_silver, samples.reports_frame(session, new_reports), airports_df
        )
    assert count_write_tasks(stages) >= 12
    assert year_of_silver.read(SILVER).count() == FLIGHTS + 12
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_finding_superseding_delivery_does_not_shuffle_single_report_flights(spark):
    rng = random.Random(0)
    # The long random destination codes are synthetic test data.
    reports = [
        samples.report(n, dest=rng.randbytes(PADDING // 2).hex())
        for n in range(FLIGHTS)
    ]
    second_delivery = {
        "file_name": "second.parquet",
        "landed_at": samples.utc(2021, 3, 1),
    }
    latest_report = samples.report(
        -1, file_name="last.parquet", landed_at=samples.utc(2021, 4, 1)
    )
    corrected_df = samples.reports_frame(
        spark, [*reports, reports[0] | second_delivery, latest_report]
    )
    with stages_of(spark) as stages:
        assert find_most_superseding_delivery(corrected_df) == tuple(
            second_delivery.values()
        )
    assert shuffle_amplification(stages) < 0.1
    duplicates_df = samples.reports_frame(
        spark, [reports[0], reports[0], latest_report]
    )
    assert find_most_superseding_delivery(duplicates_df).file_name == "last.parquet"


def test_reconciliation_shuffles_one_row_per_service_and_month(spark, tmp_path):
    days = [None, *(f"2021-01-{day:02d}" for day in range(1, 32))]
    reports = [
        samples.report(n, flightdate=day) for n in (None, *range(19)) for day in days
    ]
    input_dir = samples.write_folder(
        tmp_path, flight_reports=reports * 3, airports=[samples.airport("ATL")] * 2
    )
    reconciliation_df = all_queries()["layer_reconciliation"](spark, input_dir)
    with stages_of(spark) as stages:
        counts = {
            row.year_month: (row.flight_keys, row.silver_rows)
            for row in reconciliation_df.collect()
        }
    assert counts == {None: (20, 40), "2021-01": (620, 1240)}
    assert max(stage.shuffleWriteRecords() for stage in stages) == 40


def get_codecs(df) -> set[str]:
    return {path.split(".")[-2] for path in df.inputFiles()}


def test_silver_build_compresses_shuffle_and_output_files(spark, tmp_path):
    input_dir = samples.write_folder(
        tmp_path, flight_reports=timetable_reports(days=20)
    )
    with stages_of(spark) as stages:
        silver_df = all_queries()["silver_flights"](spark, input_dir)
    assert shuffle_amplification(stages) < 0.4
    assert get_codecs(silver_df) == {"zstd"}
    assert silver_df.count() == FLIGHTS


def test_refreshed_bronze_is_smaller_than_landing_files(spark, padded_dir):
    def get_size_bytes(df):
        files_df = df.select("_metadata.file_path", "_metadata.file_size").distinct()
        return sum(file.file_size for file in files_df.collect())

    landing_df = spark.read.parquet(f"{padded_dir}/flight_reports.parquet")
    bronze_df = build_full_warehouse(spark, padded_dir).read(BRONZE)
    assert get_size_bytes(bronze_df) < 0.7 * get_size_bytes(landing_df)
    assert bronze_df.count() == landing_df.count()


def test_quarantine_sizes_tasks_by_stored_row_count_not_bytes(spark, year_of_silver):
    with stages_of(spark) as stages:
        quarantine(year_of_silver)
    assert count_write_tasks(stages) >= 12
    assert_tables_equal(year_of_silver.read(ACCEPTED), year_of_silver.read(SILVER))
