"""Tests that streaming jobs match batch results despite out-of-order data, failures and restarts."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.operators.expectations import count_rule_results
from skyledger.plans.bronze import BRONZE
from skyledger.plans.flights import FLIGHT_RULES, clean_columns
from skyledger.plans.gold import GOLD_TABLES, airline_months
from skyledger.plans.silver import SILVER, build_silver
from skyledger.sources.flights import stream_deliveries
from skyledger.streaming import departures, layers, monitors
from skyledger.streaming.batches import StateStore
from tests import samples
from tests.comparison import assert_tables_equal, rewritten_partitions
from tests.samples import write_delivery, report, reports_frame, utc

REPORTS = samples.edge_case_reports(900, seed=5)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write each list of reports to a landing file, then run the job on all available data."""
    landing_dir = tmp_path / "landing"

    def run_stream(job, *batches):
        for reports in batches:
            write_delivery(landing_dir, str(len(list(landing_dir.glob("*")))), reports)
        deliveries_df = stream_deliveries(spark, str(landing_dir), files_per_batch=1)
        job(warehouse, deliveries_df).awaitTermination()

    return run_stream


@pytest.fixture
def deliver_roughly(deliver, warehouse, monkeypatch):
    """Stream ``REPORTS`` in three batches, injecting failures after table and state store writes."""

    def inject_failure_after(target, method_name, job, reports):
        original_write = getattr(target, method_name)

        def write_and_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            if args[0] is not layers.BATCH_RULE_COUNTS:
                raise InterruptedError("made-up failure")

        with monkeypatch.context() as patch:
            patch.setattr(target, method_name, write_and_fail)
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                deliver(job, reports)

    def run_with_failures(job, has_state_store=True):
        deliver(job, REPORTS[0::3])
        inject_failure_after(warehouse, "replace", job, REPORTS[1::3])
        if has_state_store:
            inject_failure_after(StateStore, "absorb", job, REPORTS[2::3])
        else:
            deliver(job, REPORTS[2::3])
        deliver(job)

    return run_with_failures


def test_bronze_ingests_each_row_exactly_once(spark, warehouse, deliver_roughly):
    deliver_roughly(layers.ingest_bronze, has_state_store=False)
    assert_tables_equal(
        warehouse.read(BRONZE).drop("load_batch"), reports_frame(spark, REPORTS)
    )


def test_streaming_silver_and_gold_match_full_build(spark, warehouse, deliver_roughly):
    airports_df = samples.airports_frame(spark, samples.EDGE_CASE_AIRPORTS)
    deliver_roughly(partial(layers.upsert_silver, airports=airports_df, with_gold=True))
    assert_tables_equal(
        warehouse.read(SILVER), build_silver(reports_frame(spark, REPORTS), airports_df)
    )
    for table in GOLD_TABLES:
        assert_tables_equal(warehouse.read(table), table.build(warehouse.read(SILVER)))

    last_batch_df = clean_columns(reports_frame(spark, REPORTS[2::3]))
    rule_counts_df = warehouse.read(layers.BATCH_RULE_COUNTS)
    assert rule_counts_df.count() == 3 * len(FLIGHT_RULES)
    last_batch_counts_df = rule_counts_df.filter("batch_id = 2").drop("batch_id")
    assert_tables_equal(
        last_batch_counts_df, count_rule_results(last_batch_df, FLIGHT_RULES)
    )


@pytest.mark.parametrize(
    ("job", "table", "partition"),
    [
        (layers.upsert_silver, SILVER, "2021-01-07"),
        (monitors.track_airline_kpis, monitors.LIVE_AIRLINE_KPIS, "2021-01"),
        (departures.track_airport_windows, departures.AIRPORT_WINDOWS, "2021-01-07"),
        (departures.track_duty_sessions, departures.DUTY_SESSIONS, "2021-01-07"),
    ],
    ids=["silver", "kpis", "windows", "sessions"],
)
def test_micro_batch_cost_scales_with_changed_rows(
    spark, warehouse, deliver, job, table, partition
):
    def get_shuffle_counts():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        recent_stages = [
            stages.apply(index) for index in range(min(stages.size(), 200))
        ]
        return {stage.stageId(): stage.shuffleWriteRecords() for stage in recent_stages}

    if job is layers.upsert_silver:
        job = partial(
            job, airports=samples.airports_frame(spark, [samples.airport("ATL")])
        )
    month_reports = [
        report(number, flightdate=f"2021-01-{day:02d}", tail_number=f"N{number}")
        for day in range(1, 21)
        for number in range(200)
    ]
    correction = report(
        1, flightdate="2021-01-07", depdelay=50, landed_at=utc(2021, 3, 1)
    )
    deliver(job, month_reports)
    initial_snapshot = warehouse.current(table)
    last_stage_id = max(get_shuffle_counts())

    deliver(job, [correction])
    corrected_snapshot = warehouse.current(table)
    assert rewritten_partitions(initial_snapshot, corrected_snapshot) == {partition}
    assert (
        0
        < sum(
            count
            for stage_id, count in get_shuffle_counts().items()
            if stage_id > last_stage_id
        )
        < 100
    )

    deliver(job, [correction, *month_reports])
    assert warehouse.current(table) == corrected_snapshot
    state_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{warehouse.root}/_ledgers/*"
    )
    assert state_df.count() == len(month_reports) + 1


def test_stream_rejects_silver_built_by_another_job(spark, warehouse, deliver):
    airports_df = samples.airports_frame(spark, [])
    warehouse.replace(
        SILVER, build_silver(reports_frame(spark, [report()]), airports_df)
    )
    with pytest.raises(ValueError, match="not built by this stream"):
        deliver(partial(layers.upsert_silver, airports=airports_df), [report(2)])


def test_streaming_kpis_match_batch_results(spark, warehouse, deliver_roughly):
    deliver_roughly(monitors.track_airline_kpis)
    kpis_df = warehouse.read(monitors.LIVE_AIRLINE_KPIS).drop("tallies")
    assert_tables_equal(
        kpis_df,
        airline_months(samples.flights_frame(spark, REPORTS)).select(*kpis_df.columns),
    )


def test_streaming_mean_recovers_after_non_finite_and_extreme_delays_are_corrected(
    warehouse, deliver
):
    invalid_delays = [float("nan"), float("inf"), -float("inf"), 1e300]
    initial_reports = [
        report(n, arrdelay=delay) for n, delay in enumerate([*invalid_delays, 0.5])
    ]
    corrections = [report(n, arrdelay=3, landed_at=utc(2021, 3, 1)) for n in range(4)]
    deliver(monitors.track_airline_kpis, initial_reports, corrections)
    assert warehouse.read(monitors.LIVE_AIRLINE_KPIS).first()[2:7] == (5, 0, 0, 2.5, 0)


def test_quality_monitor_counts_replayed_batch_once(spark, warehouse, deliver_roughly):
    deliver_roughly(monitors.monitor_quality, has_state_store=False)
    totals_df = (
        warehouse.read(monitors.QUALITY_ALERTS).groupBy("rule").sum("reports", "failed")
    )
    rule_results = count_rule_results(
        clean_columns(reports_frame(spark, REPORTS)), FLIGHT_RULES
    ).collect()
    assert set(totals_df.collect()) == {
        (row.rule, len(REPORTS), row.failed) for row in rule_results
    }


def test_alert_requires_failure_rate_above_one_percent(warehouse, deliver):
    midnight_overrides = {"landed_at": utc(2021, 2, 11)}
    valid_reports = [report()] * 99 + [report(**midnight_overrides)] * 98
    deliver(
        monitors.monitor_quality,
        valid_reports,
        [report(distance=0), report(distance=0, **midnight_overrides)],
    )
    [alert] = warehouse.read(monitors.QUALITY_ALERTS).filter("alert").collect()
    assert alert == (date(2021, 2, 11), "valid_distance", 99, 1, True)


def test_windows_count_each_departure_once(spark, warehouse, deliver_roughly):
    deliver_roughly(departures.track_airport_windows)
    expected = defaultdict(set)
    valid_time_df = clean_columns(reports_frame(spark, REPORTS)).filter(
        "crs_dep_min BETWEEN 0 AND 1440"
    )
    for row in valid_time_df.dropna(subset=["flight_date", "origin_code"]).collect():
        departure_key = (
            row.flight_date,
            row.airline_code,
            row.flight_number,
            row.crs_dep_min,
        )
        for hour_offset in range(3):
            window_start = datetime.fromordinal(row.flight_date.toordinal())
            window_start += timedelta(hours=row.crs_dep_min // 60 - hour_offset)
            window_departures = expected[row.origin_code.strip(" "), window_start]
            window_departures.add((*departure_key, row.origin_code, row.dest_code))

    windows = warehouse.read(departures.AIRPORT_WINDOWS).collect()
    assert sorted(row[:3] for row in windows) == sorted(
        (*k, len(v)) for k, v in expected.items()
    )


def test_window_max_delay_includes_superseded_reports(warehouse, deliver):
    initial_report = report(flightdate="2021-02-01", crsdeptime=30, depdelay=50)
    correction = initial_report | {"depdelay": 5.0, "landed_at": utc(2021, 4, 1)}
    deliver(
        departures.track_airport_windows,
        [initial_report],
        [correction],
        [report(flightdate=None)],
    )
    windows = sorted(warehouse.read(departures.AIRPORT_WINDOWS).collect())
    assert [row[1:4] for row in windows] == [
        (datetime(2021, 1, 31, 22), 1, 50),
        (datetime(2021, 1, 31, 23), 1, 50),
        (datetime(2021, 2, 1, 0), 1, 50),
    ]


def report_departing_at(dep_time: datetime, **overrides) -> dict:
    return report(
        flightdate=f"{dep_time:%Y-%m-%d}",
        crsdeptime=int(f"{dep_time:%H%M}"),
        **overrides,
    )


def test_late_arriving_report_merges_sessions_spanning_months(warehouse, deliver):
    dep_times = [
        datetime(2021, 1, 30) + timedelta(hours=6 * step) for step in range(380)
    ]
    gap_time = datetime(2021, 3, 15)
    isolated_time = dep_times[0] - timedelta(minutes=361)

    def read_sessions():
        return sorted(
            row[1:5] for row in warehouse.read(departures.DUTY_SESSIONS).collect()
        )

    job = departures.track_duty_sessions
    deliver(
        job,
        [
            report_departing_at(time)
            for time in [isolated_time, *dep_times]
            if time != gap_time
        ],
    )
    assert len(read_sessions()) == 3
    deliver(
        job,
        [report_departing_at(gap_time, cancelled=1)],
        [report_departing_at(gap_time, depdelay=7)] * 2,
    )
    assert read_sessions() == [
        (isolated_time, isolated_time, 1, 0),
        (dep_times[0], dep_times[-1], 380, 7),
    ]


def test_sessions_are_independent_of_batch_boundaries(
    spark, warehouse, deliver_roughly
):
    deliver_roughly(departures.track_duty_sessions)
    operated_df = clean_columns(reports_frame(spark, REPORTS)).filter(
        "NOT is_cancelled AND tail_number <> '' AND crs_dep_min BETWEEN 0 AND 1440"
    )
    departure_events = {
        (tail, datetime.fromordinal(day.toordinal()) + timedelta(minutes=minute))
        for tail, day, minute in operated_df.select(
            "tail_number", "flight_date", "crs_dep_min"
        ).collect()
        if day
    }
    expected = []
    for tail, time in sorted(departure_events):
        if (
            expected
            and expected[-1][0] == tail
            and time - expected[-1][2] <= timedelta(hours=6)
        ):
            expected[-1] = (tail, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((tail, time, time, 1))
    assert (
        sorted(row[:4] for row in warehouse.read(departures.DUTY_SESSIONS).collect())
        == expected
    )
