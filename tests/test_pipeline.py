"""End-to-end pipeline tests on twelve flights, with hand-calculated expected values."""

import json

import pytest

from skyledger.operators.expectations import count_rule_results
from skyledger.plans import bronze, gold, refresh, reporting, serving
from skyledger.plans.bronze import BRONZE
from skyledger.plans.silver import SILVER, build_silver
from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Warehouse
from tests.comparison import assert_tables_equal, rewritten_partitions
from tests.samples import (
    airport,
    airports_frame,
    write_delivery,
    report,
    reports_frame,
    utc,
)

RETURN_ROUTE = {"origin": "LAX", "dest": "ATL"}
CAUSES = [
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
]
REPORTS = [
    report(1, depdelay=-2, arrdelay=-5),
    report(2, **RETURN_ROUTE),
    report(3, depdelay=10, arrdelay=15, carrierdelay=10),
    report(4, depdelay=20, arrdelay=16, nasdelay=10),
    report(
        5, **RETURN_ROUTE, depdelay=50, arrdelay=60, carrierdelay=30, weatherdelay=30
    ),
    report(
        6, depdelay=55, arrdelay=61, weatherdelay=10, nasdelay=11, lateaircraftdelay=40
    ),
    report(7, depdelay=None, arrdelay=None, cancelled=1),
    report(8, depdelay=7, arrdelay=None, diverted=1),
    report(
        1,
        reporting_airline="BB",
        dest="ZZZ",
        depdelay=5,
        arrdelay=10,
        cancellationcode="A",
    ),
    report(2, reporting_airline="BB", dest="ZZZ", arrdelay=-1, distance=0),
    report(1, reporting_airline="CC", **RETURN_ROUTE),
    report(
        2,
        reporting_airline="CC",
        **RETURN_ROUTE,
        depdelay=4,
        arrdelay=3,
        **dict.fromkeys(CAUSES, 0),
    ),
    report(1, depdelay=99, arrdelay=99, landed_at=utc(2021, 2, 1)),
]
AIRPORTS = [airport("ATL"), airport("LAX")]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    write_delivery(input_dir / "flights/year=2021/month=01", "first", REPORTS)
    (input_dir / "airports.json").write_text(json.dumps(AIRPORTS, indent=2))
    return str(input_dir / "flights"), str(input_dir / "airports.json")


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory, inputs):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")), "refreshed")
    refresh.refresh(warehouse, *inputs)
    return warehouse


def test_silver_delay_buckets_and_quality_flags(refreshed):
    flag_cols = ["is_arr_del15", "dq_delay_cause_mismatch", "dq_cancel_code_mismatch"]
    silver_df = refreshed.read(SILVER).orderBy("airline_code", "flight_number")
    assert silver_df.select(
        "delay_bucket", *flag_cols, "dq_unknown_dest_airport"
    ).collect() == [
        ("EARLY", False, False, False, False),
        ("ON_TIME", False, False, False, False),
        ("MINOR_DELAY", False, False, False, False),
        ("MAJOR_DELAY", True, True, False, False),
        ("MAJOR_DELAY", True, False, False, False),
        ("SEVERE_DELAY", True, False, False, False),
        ("CANCELLED", None, False, True, False),
        ("SEVERE_DELAY", None, False, False, False),
        ("MINOR_DELAY", False, True, True, True),
        ("EARLY", False, False, False, True),
        ("ON_TIME", False, False, False, False),
        ("MINOR_DELAY", False, False, False, False),
    ]


def test_rule_failures_are_logged_without_dropping_rows(refreshed):
    log_rows = refreshed.read(refresh.QUALITY_LOG).collect()
    row_counts = dict(
        zip((table.name for table in refresh.LAYERS), [13, 12, 3, 2, 2, 3])
    )
    assert len(log_rows) == 8 + 6 + 4 * 3
    assert all(
        row.passed + row.failed == row_counts[row.table_name] for row in log_rows
    )
    assert {
        (row.table_name, row.rule): row.failed for row in log_rows if row.failed
    } == {
        ("bronze_flights", "valid_distance"): 1,
        ("bronze_flights", "causes_match"): 3,
        ("bronze_flights", "cancel_code_matches"): 2,
        ("silver_flights", "valid_distance"): 1,
    }


def test_airline_kpis_skip_rank_after_tie(refreshed):
    rows = gold.read_sorted(refreshed, gold.AIRLINE_KPIS).collect()
    assert [row.monthly_rank for row in rows] == [1, 1, 3]
    assert rows[2][3:12] == ("AA", 8, 8, 1, 3, 24.5, 20, 15, 61)
    assert rows[2][12:] == (40, 40, 21, None, 40, 1, 1, 1, 2, 2, 25, 12.5, 37.5, 3)


def test_route_performance_aggregates_both_directions(refreshed):
    assert gold.read_sorted(refreshed, gold.ROUTE_PERFORMANCE).collect() == [
        (2021, "ATL→LAX", "ATL", "LAX", 10, 1, 18.75, 61, 1000, 30, 10),
        (2021, "ATL→ZZZ", "ATL", "ZZZ", 2, 0, 4.5, 10, 500, 0, 0),
    ]


def test_airport_performance_aggregates_by_origin(refreshed):
    rows = gold.read_sorted(refreshed, gold.AIRPORT_PERFORMANCE).collect()
    assert [(row.origin_code, *row[8:]) for row in rows] == [
        ("ATL", 8, 1, 95 / 7, 16, 61, 12.5, 25, 2, 2),
        ("LAX", 4, 0, 13.5, 15.75, 60, 0, 25, 2, 1),
    ]


def test_primary_cause_handles_ties_and_months_without_causes(refreshed):
    rows = gold.read_sorted(refreshed, gold.DELAY_CAUSES).collect()
    assert [(row.airline_code, row.delayed_flights, *row[10:]) for row in rows] == [
        ("AA", 4, 152, 141, 28.37, 28.37, 14.89, None, 28.37, "CARRIER"),
        ("BB", 1, 10, 0, None, None, None, None, None, "LATE_AIRCRAFT"),
        ("CC", 1, 3, 0, None, None, None, None, None, "LATE_AIRCRAFT"),
    ]
    causes_df = gold.cause_mix(refreshed.read(SILVER), unattributed=None)
    assert causes_df.filter("primary_cause IS NULL").count() == 2


def test_airport_join_trims_only_spaces_and_fans_out_on_duplicate_codes(spark):
    reports = [
        report(1, origin=" ATL"),
        report(2, origin="\tATL"),
        report(3, origin="atl"),
    ]
    airports_df = airports_frame(spark, [*AIRPORTS, airport(" LAX")])
    silver_df = build_silver(reports_frame(spark, reports), airports_df)
    origin_counts = (
        silver_df.groupBy("origin_code", "dq_unknown_origin_airport").count().collect()
    )
    assert sorted(origin_counts) == [
        ("\tATL", True, 2),
        (" ATL", False, 2),
        ("atl", True, 2),
    ]


def test_interrupted_refresh_resumes(warehouse, inputs, refreshed, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "publish_gold", interrupt)
        refresh.refresh(warehouse, *inputs, run_id="monday")
    silver_snapshot = warehouse.current(SILVER)
    for _ in range(2):
        assert (
            refresh.refresh(warehouse, *inputs, run_id="monday").first().run_number == 1
        )
    assert warehouse.current(SILVER) == silver_snapshot

    refresh.refresh(warehouse, *inputs, run_id="tuesday")
    assert [warehouse.notes(table)["run_id"] for table in refresh.LAYERS] == [
        "tuesday"
    ] * 6
    run_counts_df = warehouse.read(refresh.QUALITY_LOG).groupBy("run_number").count()
    assert dict(run_counts_df.collect()) == {1: 26, 2: 26}
    assert_tables_equal(
        refresh.describe_layers(warehouse), refresh.describe_layers(refreshed)
    )


def test_merge_is_logged_once_with_full_table_counts(spark, warehouse, inputs):
    refresh_log_df = refresh.refresh(warehouse, *inputs)
    deliveries_df = reports_frame(
        spark, [report(flightdate="n/a", reporting_airline=None)] * 2
    )
    for _ in range(2):
        merge_log_df = refresh.ingest_deliveries(
            warehouse, deliveries_df, airports_frame(spark, AIRPORTS), "b"
        )
    assert_tables_equal(
        warehouse.read(refresh.QUALITY_LOG), refresh_log_df.unionByName(merge_log_df)
    )
    for table in refresh.LAYERS:
        logged_df = merge_log_df.filter(merge_log_df.table_name == table.name).select(
            "rule", "passed", "failed"
        )
        assert_tables_equal(
            logged_df, count_rule_results(warehouse.read(table), table.rules)
        )
    date_rule_results = merge_log_df.filter(
        "rule IN ('valid_flight_date', 'valid_period')"
    ).collect()
    assert [row[3:] for row in date_rule_results] == [
        (13, 2),
        (12, 1),
        (3, 1),
        (2, 1),
        (2, 1),
        (3, 0),
    ]


def test_yearly_loads_resume_and_reload(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    for year in (2021, 2022, 2023):
        write_delivery(
            landing_dir / f"year={year}/month=01",
            "first",
            [report(folder_year=year)] * 2,
        )
    bronze.load_year(warehouse, str(landing_dir), 2021)
    assert bronze.load_pending_years(warehouse, str(landing_dir)) == [2022, 2023]
    assert bronze.load_pending_years(warehouse, str(landing_dir)) == []

    write_delivery(
        landing_dir / "year=2022/month=02",
        "late",
        [report(folder_year=2022, folder_month=2)],
    )
    initial_snapshot = warehouse.current(BRONZE)
    bronze.load_year(warehouse, str(landing_dir), 2022)
    assert rewritten_partitions(initial_snapshot, warehouse.current(BRONZE)) == {
        "year-2022"
    }
    year_counts = warehouse.read(BRONZE).groupBy("folder_year").count().collect()
    assert dict(year_counts) == {2021: 2, 2022: 3, 2023: 2}


def test_publish_to_serving_preserves_values_and_is_idempotent(
    spark, refreshed, tmp_path
):
    store = serving.ServingStore(spark, str(tmp_path), "shop")
    serving.publish_to_serving(refreshed, store)
    serving.publish_to_serving(refreshed, store)
    serving.ServingStore(spark.newSession(), str(tmp_path), "visitor").open()
    for table in gold.GOLD_TABLES:
        assert_tables_equal(
            spark.table(f"shop_analytics.{table.name}"), refreshed.read(table)
        )
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/analytics/{table.name}"),
            refreshed.read(table),
        )
    views = [spark.table(f"visitor_reporting.{view.name}") for view in reporting.VIEWS]
    assert [view.count() for view in views] == [3, 1, 2]
    trend_df = spark.table("visitor_reporting.vw_delay_trend_monthly")
    assert trend_df.collect() == [("2021-01", 12, 33.33, 25, 8.33, 15.9, 149 / 11)]


def test_serving_store_recovers_from_failure_between_renames(
    spark, refreshed, tmp_path, monkeypatch
):
    store = serving.ServingStore(spark, str(tmp_path), "halted")
    original_rename = Folder.rename
    serving.publish_to_serving(refreshed, store)

    def rename_and_fail(*args):
        original_rename(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_and_fail)
        store.replace(
            "analytics", gold.AIRLINE_KPIS, refreshed.read(gold.AIRLINE_KPIS).limit(2)
        )
    store.open()
    assert spark.table("halted_reporting.vw_airline_scorecard").count() == 2


def test_publish_to_serving_rejects_stale_gold(spark, warehouse, refreshed, tmp_path):
    warehouse.replace(SILVER, refreshed.read(SILVER))
    with pytest.raises(ValueError, match="behind silver"):
        serving.publish_to_serving(
            warehouse, serving.ServingStore(spark, str(tmp_path / "store"))
        )


def test_view_reflects_table_overwrite(spark, warehouse, refreshed):
    kpis_df = refreshed.read(gold.AIRLINE_KPIS)
    warehouse.replace(gold.AIRLINE_KPIS, kpis_df)
    assert reporting.register_view(reporting.SCORECARD_VIEW, warehouse).count() == 3
    warehouse.replace(gold.AIRLINE_KPIS, kpis_df.filter("monthly_rank = 1"))
    assert spark.table("vw_airline_scorecard").count() == 2
