"""Test that sketch-based estimates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skyledger.analytics import summaries
from skyledger.quality.deliveries import bronze_column_profile
from skyledger.schema import REPORT_COLUMNS
from tests.comparison import run_statement


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def group_by_period(flights, key_column):
    dated = flights.dropna(subset="flight_year")
    yearly = dated.assign(period=dated["flight_year"].astype(int).astype(str))
    all_periods = pd.concat([yearly, dated.assign(period="ALL")])
    groups = all_periods.groupby([key_column, "period"], dropna=False)
    return {
        (None if pd.isna(key) else key, period): rows for (key, period), rows in groups
    }


def timed_flights(data_dir, *columns):
    return (
        run_statement("timed_flights", data_dir)
        .select(["flight_year", *columns])
        .to_pandas()
    )


def test_column_profile(spark, awkward_dir):
    reports = pq.read_table(f"{awkward_dir}/flight_reports.parquet")
    profile = bronze_column_profile(spark, awkward_dir).collect()
    assert len(profile) == 3 * len(REPORT_COLUMNS)
    for row in profile:
        column = reports.filter(pc.field("folder_year") == row.folder_year)[
            row.column_name
        ]
        distinct_values = column.drop_null().unique().to_pylist()
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert row.distinct_estimate == approx_count(len(distinct_values))
        if not distinct_values:
            assert row[5:] == (None, None, None)
        elif REPORT_COLUMNS[row.column_name] == "string":
            assert row[5:] == (None, None, max(map(len, distinct_values)))
        else:
            np.testing.assert_equal(row[5:], (*np.sort(distinct_values)[[0, -1]], None))


def test_percentiles_from_monthly_sketches(spark, medium_dir):
    flights = timed_flights(medium_dir, "airline_code", "flown_arr_delay")
    expected = group_by_period(flights.dropna(subset="flown_arr_delay"), "airline_code")
    rows = summaries.delay_percentile_summaries(spark, medium_dir).collect()
    assert {row[:2]: row.delay_count for row in rows} == {
        k: len(v) for k, v in expected.items()
    }
    for row in rows:
        delays = expected[row[:2]]["flown_arr_delay"]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert (delays < estimate).sum() <= (quantile + 0.01) * len(delays) + 1
            assert (delays <= estimate).sum() >= (quantile - 0.01) * len(delays) - 1


def test_distinct_counts_from_monthly_sketches(spark, awkward_dir):
    service_key = ["airline_code", "flight_number"]
    flights = timed_flights(awkward_dir, "origin", "tail_number", *service_key)
    expected = group_by_period(flights.dropna(subset="origin"), "origin")
    rows = summaries.distinct_fleet_summaries(spark, awkward_dir).collect()
    assert {row[:2]: row.departures for row in rows} == {
        k: len(v) for k, v in expected.items()
    }
    for row in rows:
        group = expected[row[:2]]
        assert row.aircraft_estimate == approx_count(
            len(set(group["tail_number"]) - {None, ""})
        )
        assert row.services_estimate == approx_count(
            len(group[service_key].dropna().drop_duplicates())
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    flights = spark.range(600_000).selectExpr(
        "DATE '2021-01-01' AS flight_date",
        "2021 AS flight_year",
        "string(id % 7) AS year_month",
        "'AA' AS airline_code",
        "'ATL' AS origin_code",
        "false AS is_cancelled",
        "double(id) AS arr_delay",
        "string(id % 50000) AS tail_number",
        "id AS flight_number",
    )
    delays = summaries.build_delay_sketches(flights)
    fleets = summaries.build_fleet_sketches(flights)
    assert max(len(row.delays) for row in delays.collect()) < 32_000
    assert max(len(row.services) for row in fleets.collect()) < 32_000
    percentiles = summaries.estimate_delay_percentiles(delays).first()[3:]
    assert percentiles == pytest.approx((300_000, 570_000, 594_000), abs=6000)
    assert summaries.estimate_fleet_counts(fleets).first()[3:] == (
        approx_count(50_000),
        approx_count(600_000),
    )
