"""Test that withdrawals and repairs match a full rebuild and rewrite only affected partitions."""

import re
from contextlib import suppress
from datetime import date

import pyarrow.parquet as pq
import pytest

from skyledger.plans import corrections
from skyledger.plans.bronze import BRONZE, publish_bronze
from skyledger.plans.gold import GOLD_TABLES
from skyledger.plans.incremental import update_gold
from skyledger.plans.refresh import LAYERS
from skyledger.plans.silver import SILVER, build_silver, publish_silver
from tests.comparison import assert_tables_equal, rewritten_partitions
from tests.samples import (
    airport,
    airports_frame,
    report,
    reports_frame,
    utc,
    write_folder,
)

BAD_DELIVERY = {"file_name": "bad.parquet", "landed_at": utc(2021, 6, 1)}
BAD_REPORTS = [
    report(1, arrdelay=99, **BAD_DELIVERY),
    report(4, flightdate="n/a", arrdelay=99, **BAD_DELIVERY),
    report(5, flightdate="2023-04-01", arrdelay=99, **BAD_DELIVERY),
]
GOOD_REPORTS = [
    report(1, arrdelay=30),
    report(2, arrdelay=-50),
    report(3, flightdate="2022-03-01", arrdelay=8),
    report(
        3,
        flightdate="2022-03-01",
        arrdelay=None,
        **BAD_DELIVERY | {"landed_at": utc(2022, 6, 1)}
    ),
    report(4, flightdate=None),
]


@pytest.fixture
def airports(spark):
    return airports_frame(spark, [airport("ATL"), airport("LAX"), airport("LAX")])


def load(warehouse, reports, airports):
    publish_bronze(warehouse, reports_frame(warehouse.spark, reports))
    publish_silver(warehouse, airports)


def test_retried_withdrawal_matches_full_rebuild(
    spark, warehouse, airports, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    load(warehouse, BAD_REPORTS + GOOD_REPORTS, airports)
    update_gold(warehouse)
    silver_before = warehouse.current(SILVER)
    delivery = corrections.Delivery(**BAD_DELIVERY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "update_gold", raise_interrupted)
        corrections.withdraw(warehouse, delivery, airports)
    corrections.withdraw(warehouse, delivery, airports)

    good_reports_df = reports_frame(spark, GOOD_REPORTS)
    assert_tables_equal(warehouse.read(BRONZE).drop("load_batch"), good_reports_df)
    assert_tables_equal(warehouse.read(SILVER), build_silver(good_reports_df, airports))
    for table in GOLD_TABLES:
        assert_tables_equal(warehouse.read(table), table.build(warehouse.read(SILVER)))
    assert rewritten_partitions(silver_before, warehouse.current(SILVER)) == {
        "2021-01",
        "2023-04",
        None,
    }

    snapshots = list(map(warehouse.current, LAYERS))
    corrections.withdraw(warehouse, delivery, airports)
    assert list(map(warehouse.current, LAYERS)) == snapshots


def test_withdrawal_defaults_to_delivery_with_most_overrides(spark, tmp_path):
    data_dir = write_folder(tmp_path, flight_reports=BAD_REPORTS + GOOD_REPORTS)
    rows = corrections.delivery_withdrawal(spark, data_dir).collect()
    assert {row.withdrawn_file for row in rows} == {"bad.parquet"}
    assert {row.period for row in rows} == {"2021", "2021-01", "2022", "2022-03", None}
    assert {
        row.table_name: row[3:] for row in rows if row.period in ("2021", "2021-01")
    } == {
        "bronze_flights": (2, 2, 80),
        "silver_flights": (2, 2, 80),
        "airline_monthly_kpis": (1, 2, 10),
        "route_annual_performance": (1, 2, 10),
        "airport_monthly_performance": (1, 2, 10),
        "delay_cause_analysis": (1, 1, 30),
    }


def test_repair_normalizes_only_recoverable_dates_and_codes(spark):
    # These dates and codes are intentionally malformed.
    repairable = ["1/3/2021", "01/03/2021", "2021-1-3", "2021-01-3 00:00:00"]
    unrepairable = [
        "2/30/2021",
        "1/3/21",
        "2021-01-03 00:00:01",
        " 2021-1-3",
        "2021-1-3\n",
        "",
        None,
    ]
    dates = dict.fromkeys(repairable, "2021-01-03") | {
        text: text for text in unrepairable
    }
    codes = {"\xa0 atl\t": "ATL", "a b": "A B", "ßé\n": "ßé\n", " ": "", None: None}
    reports = [report(flightdate=text) for text in dates] + [
        report(dest=code) for code in codes
    ]
    repaired = corrections.repair_reports(reports_frame(spark, reports)).collect()
    assert [row.flightdate for row in repaired[: len(dates)]] == list(dates.values())
    assert [row.dest for row in repaired[len(dates) :]] == list(codes.values())


def test_repairs_resolve_key_collisions_and_merge_duplicates(warehouse, airports):
    reports = [
        report(1, flightdate="2/1/2021", arrdelay=1),
        report(1, flightdate="2/2/2021", arrdelay=2),
        report(1, flightdate="0", arrdelay=3),
        report(2, arrdelay=4, landed_at=utc(2021, 3, 1)),
        *[report(2, origin=" atl", arrdelay=5)] * 2,
        report(3, flightdate="2022-01-01", arrdelay=6),
    ]
    load(warehouse, reports, airports)
    bronze_before = warehouse.current(BRONZE)
    silver_before = warehouse.current(SILVER)
    for _ in range(2):
        counts_df = corrections.replay_repairs(warehouse, airports)
        delays = sorted(row.arr_delay for row in warehouse.read(SILVER).collect())
        assert delays == [1, 1, 2, 2, 3, 3, 4, 4, 6, 6]
    repair_counts = counts_df.select("flight_number", "repaired_reports").collect()
    assert sorted(repair_counts) == [(1, 1), (1, 1), (2, 2)]
    rebuilt_df = build_silver(
        corrections.repair_reports(warehouse.read(BRONZE)), airports
    )
    assert_tables_equal(warehouse.read(SILVER), rebuilt_df)
    assert warehouse.current(BRONZE) == bronze_before
    assert rewritten_partitions(silver_before, warehouse.current(SILVER)) == {
        "2021-01",
        "2021-02",
        None,
    }


def reference_repair(row):
    row = dict(row)
    patterns = [
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
        r"(?P<year>\d{4})-(?P<month>\d\d?)-(?P<day>\d\d?)(?: 00:00:00)?",
    ]
    for match in filter(
        None, (re.fullmatch(regex, row["flightdate"] or "") for regex in patterns)
    ):
        with suppress(ValueError):
            row["flightdate"] = str(
                date(**{k: int(v) for k, v in match.groupdict().items()})
            )
    for column in ("reporting_airline", "origin", "dest"):
        if row[column]:
            row[column] = re.sub(
                "[a-z]", lambda m: m[0].upper(), row[column].strip(" \t\xa0")
            )
    return row
