"""Test incremental merges, backfills and airport re-enrichment.

Each must match a full rebuild and rewrite only the affected partitions.
"""

import pytest

from skyledger.operators.expectations import count_rule_results
from skyledger.plans import history, incremental
from skyledger.plans.bronze import load_batch, publish_bronze
from skyledger.plans.compaction import compact
from skyledger.plans.gold import GOLD_TABLES
from skyledger.plans.silver import SILVER, build_silver, publish_silver
from tests.comparison import assert_tables_equal, rewritten_partitions
from tests.samples import airport, airports_frame, report, reports_frame, utc

LATER_DELIVERY = {
    "landed_at": utc(2022, 6, 1),
    "file_name": "later.parquet",
    "folder_year": 2022,
}
REPORTS = [
    report(1, arrdelay=30),
    report(2, flightdate="2021-02-01", arrdelay=30),
    report(3, flightdate="2022-03-01", arrdelay=30),
    report(4, flightdate="junk", reporting_airline=None),
]
UPDATES = [
    report(1, arrdelay=None, **LATER_DELIVERY),
    report(2, flightdate="2021-02-01", arrdelay=99, landed_at=utc(2021, 2, 9)),
    report(3, flightdate="2022-03-01", arrdelay=99),
    report(4, flightdate=None, reporting_airline=None, **LATER_DELIVERY),
    report(5, flightdate="2023-04-01", **LATER_DELIVERY),
]


@pytest.fixture
def airports(spark):
    return airports_frame(spark, [airport("ATL"), airport("LAX"), airport("LAX")])


@pytest.fixture
def updates(spark):
    return reports_frame(spark, UPDATES)


@pytest.fixture
def loaded(spark, warehouse, airports):
    publish_bronze(warehouse, reports_frame(spark, REPORTS))
    publish_silver(warehouse, airports)
    return warehouse


def test_merge_upserts_only_newer_reports_and_is_idempotent(loaded, updates, airports):
    silver_before = loaded.current(SILVER)
    changes = incremental.merge_into_silver(loaded, updates, airports)
    actions = dict(changes.select("flight_number", "merge_action").collect())
    assert actions == {1: "UPDATED", 4: "UPDATED", 5: "INSERTED"}
    delays = loaded.read(SILVER).groupBy("flight_number", "arr_delay").count().collect()
    assert sorted(delays) == [
        (1, None, 2),
        (2, 30, 2),
        (3, 30, 2),
        (4, 0, 2),
        (5, 0, 2),
    ]
    silver_after = loaded.current(SILVER)
    assert rewritten_partitions(silver_before, silver_after) == {
        "2021-01",
        "2023-04",
        None,
    }

    assert incremental.merge_into_silver(loaded, updates, airports).isEmpty()
    assert loaded.current(SILVER) == silver_after


def test_gold_update_matches_full_rebuild_after_retried_merge(
    loaded, updates, airports
):
    incremental.update_gold(loaded)
    gold_before = {table.name: loaded.current(table) for table in GOLD_TABLES}
    incremental.merge_into_silver(loaded, updates, airports)
    incremental.merge_into_silver(loaded, updates, airports)

    rebuilt = incremental.update_gold(loaded)
    assert rebuilt["airline_monthly_kpis"] == {"2021-01", "2023-04", None}
    assert rebuilt["route_annual_performance"] == {"2021", "2023", None}
    for table in GOLD_TABLES:
        assert_tables_equal(loaded.read(table), table.build(loaded.read(SILVER)))
        assert (
            rewritten_partitions(gold_before[table.name], loaded.current(table))
            <= rebuilt[table.name]
        )
    assert not any(incremental.update_gold(loaded).values())


def test_backfill_applies_late_arriving_rows_to_target_year_only(
    loaded, updates, airports
):
    silver_before = loaded.current(SILVER)
    load_batch(loaded, updates, "updates")
    for _ in range(2):
        incremental.backfill_year(loaded, airports, 2021)
        delays = (
            loaded.read(SILVER).groupBy("flight_number", "arr_delay").count().collect()
        )
        assert sorted(delays) == [(1, None, 2), (2, 30, 2), (3, 30, 2), (4, 0, 2)]
    assert rewritten_partitions(silver_before, loaded.current(SILVER)) == {
        "2021-01",
        "2021-02",
    }


def test_rule_counts_stay_consistent_and_compaction_does_not_invalidate_gold(
    spark, loaded, airports
):
    def assert_rule_counts_match_silver():
        rule_results = count_rule_results(loaded.read(SILVER), SILVER.rules).collect()
        assert loaded.rule_counts(SILVER) == {row.rule: row[1:] for row in rule_results}

    new_reports = reports_frame(spark, [report(9, flightdate="2022-03-02", distance=0)])
    incremental.merge_into_silver(loaded, new_reports, airports)
    assert_rule_counts_match_silver()
    incremental.backfill_year(loaded, airports, 2021)
    assert_rule_counts_match_silver()
    incremental.update_gold(loaded)
    assert compact(loaded, SILVER) == {"2022-03"}
    assert_rule_counts_match_silver()
    assert not any(incremental.update_gold(loaded).values())


def test_reenrichment_matches_full_rebuild(spark, loaded):
    new_airports = airports_frame(spark, [airport("ATL", name=name) for name in "abc"])
    for _ in range(2):
        incremental.reenrich_silver(loaded, new_airports)
        assert_tables_equal(
            loaded.read(SILVER),
            build_silver(reports_frame(spark, REPORTS), new_airports),
        )


def test_history_supports_point_in_time_queries(spark):
    delay_updates = enumerate([5, 5, None, None, 5], start=1)
    reports = [
        report(arrdelay=delay, landed_at=utc(2021, 3, day))
        for day, delay in delay_updates
    ]
    versions = history.build_flight_versions(reports_frame(spark, reports))

    def query_as_of(*time_parts):
        return (
            history.get_versions_as_of(versions, utc(*time_parts))
            .select("version", "arr_delay")
            .collect()
        )

    assert query_as_of(2021, 2, 28) == []
    assert query_as_of(2021, 3, 2, 23) == [(1, 5)]
    assert query_as_of(2021, 3, 3) == [(2, None)]
    assert query_as_of(2030, 1, 1) == [(3, 5)]
