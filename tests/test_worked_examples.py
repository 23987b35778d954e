"""Boundary-value tests for queries, using small flight datasets and hand-calculated results."""

import json
import math
from datetime import date
from typing import NamedTuple

import pytest

from skyledger.queries import all_queries
from tests.samples import airport, report, utc, write_folder

QUERIES = all_queries()


class Example(NamedTuple):
    """A query test case: input reports, columns to compare, expected rows and extra input tables."""

    reports: list[dict]
    columns: str
    expected: list[tuple]
    tables: dict | None = None


def leg(flight_number, origin, dest, sched_dep, sched_arr, **overrides):
    return report(
        flight_number,
        origin=origin,
        dest=dest,
        crsdeptime=sched_dep,
        crsarrtime=sched_arr,
        **overrides,
    )


def report_on(month_day, flight_number=1, **overrides):
    return report(flight_number, flightdate=f"2021-{month_day}", **overrides)


def january(day):
    return date(2021, 1, day)


EXAMPLES = {
    "flight_utc_times": Example(
        [
            report_on("03-14", 1, crsdeptime=159),
            report_on("03-14", 2, crsdeptime=230),
            report_on("03-14", 3, crsdeptime=300),
            report_on("11-07", 4, crsdeptime=130),
            report_on("11-07", 5, crsdeptime=200, arrdelay=0.5),
            report_on("01-03", 6, crsdeptime=2400, cancelled=1),
            report_on("01-03", 7, origin="DEL", arrdelay=10001),
            report_on("01-03", 8, origin="TWO"),
        ],
        "flight_number sched_dep_utc actual_arr_utc",
        [
            (1, utc(2021, 3, 14, 6, 59), utc(2021, 3, 14, 8, 59)),
            (2, utc(2021, 3, 14, 7, 30), utc(2021, 3, 14, 9, 30)),
            (3, utc(2021, 3, 14, 7), utc(2021, 3, 14, 9)),
            (4, utc(2021, 11, 7, 5, 30), utc(2021, 11, 7, 7, 30)),
            (5, utc(2021, 11, 7, 7), utc(2021, 11, 7, 9, 0, 30)),
            (6, utc(2021, 1, 4, 5), None),
            (7, utc(2021, 1, 3, 3, 30), None),
            (8, None, None),
        ],
        {
            "airports": [
                *map(airport, ["ATL", "TWO", "TWO"]),
                airport("DEL", tz_database="\\N", timezone="5.5"),
            ]
        },
    ),
    "peak_flights_under_way": Example(
        [
            report_on("01-03", 1, crsdeptime=900),
            report_on("01-03", 2, crsdeptime=1100),
            report_on("01-05", 3, crsdeptime=1601),
            report_on("01-05", 4, crsdeptime=1800),
            report_on("01-08", 5, crsdeptime=1700),
        ],
        "utc_date peak_flights peak_at",
        [
            (january(3), 1, utc(2021, 1, 3, 14)),
            (january(5), 2, utc(2021, 1, 5, 23)),
            (january(6), 1, utc(2021, 1, 6)),
            (january(8), 1, utc(2021, 1, 8, 22)),
        ],
        {"airports": [airport("ATL")]},
    ),
    "aircraft_turnarounds": Example(
        [
            leg(1, "AAA", "BBB", 0, 100, arrdelay=20),
            leg(2, "BBB", "CCC", 100, 200, depdelay=5),
            leg(3, " CCC", "DDD", 800, 900, depdelay=None),
            leg(4, "DDD", "EEE", 1501, 1600),
            leg(5, "EEE", "FFF", 1559, 2330),
            leg(
                6,
                "FFF",
                "AAA",
                30,
                130,
                flightdate="2021-01-04",
                reporting_airline="BB",
            ),
        ],
        "inbound_flight_number flight_number scheduled_ground_min actual_ground_min",
        [(1, 2, 0, -15), (2, 3, 360, None), (5, 6, 60, 60)],
    ),
    "rotation_breaks": Example(
        [
            leg(1, "AAA", "BBB", 600, 700),
            leg(2, "BBB", "CCC", 700, 800),
            leg(3, "CCC", "DDD", 759, 900),
            leg(4, "EEE", "FFF", 759, 900, flightdate="2021-01-04"),
            leg(5, "GGG", "AAA", 800, 900, flightdate="2021-01-05"),
        ],
        "inbound_flight_number flight_number problem",
        [(2, 3, "OVERLAP"), (3, 4, "ELSEWHERE")],
    ),
    "delay_root_causes": Example(
        [
            leg(
                1,
                "AAA",
                "BBB",
                100,
                200,
                weatherdelay=30,
                nasdelay=30,
                lateaircraftdelay=99,
            ),
            leg(2, "BBB", "CCC", 300, 400, lateaircraftdelay=40, carrierdelay=50),
            leg(3, "CCC", "DDD", 500, 600, lateaircraftdelay=0.5),
            leg(4, "DDD", "EEE", 700, 800, lateaircraftdelay=0, carrierdelay=0),
            leg(5, "EEE", "FFF", 900, 1000, lateaircraftdelay=7),
            leg(6, "FFF", "AAA", 1601, 1700, lateaircraftdelay=9),
        ],
        "flight_number root_cause knock_on_flights knock_on_minutes",
        [(1, "WEATHER", 2, 40.5), (4, "UNKNOWN", 1, 7)],
    ),
    "missed_connections": Example(
        [
            leg(1, "AAA", "HUB", 2100, 2200, arrdelay=15),
            leg(2, "HUB", "BBB", 2244, 2359),
            leg(3, "HUB", "BBB", 2245, 2359),
            leg(4, "HUB", "BBB", 2245, 2359, depdelay=-0.5),
            leg(5, "HUB", "AAA", 2300, 2359, depdelay=-50),
            leg(6, "HUB", "CCC", 100, 300, flightdate="2021-01-04", cancelled=1),
            leg(7, "HUB", "CCC", 101, 300, flightdate="2021-01-04"),
        ],
        "airport_code connections cancelled_connections missed_connections",
        [("HUB", 3, 1, 1)],
    ),
    "earliest_arrivals": Example(
        [
            leg(1, "HUB", "AAA", 600, 700, arrdelay=10),
            leg(2, "AAA", "BBB", 740, 900),
            leg(3, "AAA", "CCC", 739, 900),
            leg(4, "BBB", "DDD", 900, 2350, depdelay=30, arrdelay=20),
            leg(5, "HUB", "BBB", 800, 901),
            leg(6, "HUB", "BBB", 900, 1000),
            leg(7, "HUB", "CCC", 900, 1000, cancelled=1),
        ],
        "hub_code airport_code arrival_min",
        [("HUB", "AAA", 430), ("HUB", "BBB", 540), ("HUB", "DDD", 1450)],
    ),
    "kpi_restatement": Example(
        [
            report(1, arrdelay=16, landed_at=utc(2021, 2, 28, 23, 59, 59)),
            report(2, arrdelay=15),
        ],
        "closing_flights closing_late closing_cancelled final_flights final_late final_cancelled",
        [(2, 1, 0, 3, 0, 2)],
        {
            "flight_updates": [
                report(n, cancelled=1, landed_at=utc(2021, 3, 1)) for n in (1, 3)
            ]
        },
    ),
    "correction_profile": Example(
        [
            *map(report, (1, 2, 3)),
            report(1, arrdelay=5, landed_at=utc(2021, 2, 12)),
            report(1, arrdelay=None, tail_number="N2", landed_at=utc(2021, 2, 17)),
            report(2, landed_at=utc(2021, 2, 20)),
        ],
        "total_flights corrected_flights corrections tail_number_changes arr_delay_changes "
        "dep_delay_changes avg_days_until_corrected",
        [(3, 1, 2, 1, 2, 0, 3.5)],
    ),
    "severe_delay_breakdown": Example(
        [
            report(1, arrdelay=60),
            report(2, arrdelay=60.5),
            report(3, arrdelay=61, diverted=1),
            report(4, arrdelay=None, diverted=1),
            report(5, arrdelay=None),
            report(6, arrdelay=None, cancelled=1),
        ],
        "severe_flights over_an_hour diverted unreported",
        [(4, 2, 1, 1)],
    ),
    "report_consistency": Example(
        [
            report(deptime=901, arrtime=1102),
            report(
                crsdeptime=2350, deptime=5, depdelay=15, depdel15=1, depdelayminutes=15
            ),
            report(depdelay=14.5, depdel15=1, arrdelay=-3, arrdelayminutes=-3),
            report(actualelapsedtime=121, airtime=121),
            report(actualelapsedtime=121.5, airtime=122),
        ],
        "rule passed failed",
        [
            ("air_time", 4, 1),
            ("arrival_clock", 4, 1),
            ("arrival_floor", 4, 1),
            ("departure_clock", 5, 0),
            ("departure_floor", 5, 0),
            ("elapsed_time", 4, 1),
            ("late_departure_flag", 4, 1),
        ],
    ),
    "on_time_change_drivers": Example(
        [
            *(report(n, arrdelay=n) for n in (0, 1)),
            *(report(n, dest="BOS", arrdelay=9) for n in (0, 1)),
            *(
                report(n, flightdate="2022-01-03", origin="LAX", dest="ATL")
                for n in range(3)
            ),
            report(flightdate="2022-01-03", dest="JFK", cancelled=1),
            report(flightdate="2024-01-03"),
        ],
        "route_dest flight_year total_flights prev_flights punctuality_points mix_points",
        [
            ("BOS", 2022, 0, 2, 0, 25),
            ("JFK", 2022, 1, 0, 0, -12.5),
            ("LAX", 2022, 3, 2, 31.25, 6.25),
        ],
    ),
    "departure_congestion": Example(
        [
            report_on("01-03", 1, crsdeptime=2315),
            report_on("01-03", 2, crsdeptime=2345, depdelay=8),
            report_on("01-04", 3, crsdeptime=15, depdelay=3),
            report_on("01-04", 4, crsdeptime=46, cancelled=1),
        ],
        "congestion_band total_flights avg_neighbours avg_dep_delay_min",
        [(0, 1, 0, None), (1, 2, 1, 1.5), (2, 1, 2, 8)],
    ),
    "chronically_late_services": Example(
        [
            report_on(f"{month:02d}-{day + 10}", arrdelay=15 + (day < late_count))
            for month, flight_count, late_count in [
                (1, 10, 6),
                (2, 11, 6),
                (3, 10, 5),
                (4, 9, 9),
                (5, 10, 9),
            ]
            for day in range(flight_count)
        ],
        "first_month last_month chronic_months total_flights disrupted_flights",
        [("2021-01", "2021-02", 2, 21, 12), ("2021-05", "2021-05", 1, 10, 9)],
    ),
    "disruption_episodes": Example(
        [
            report_on(
                f"01-{day}", flight_number, arrdelay=15 + (flight_number < late_count)
            )
            for day, flight_count, late_count in [
                (10, 4, 2),
                (11, 3, 2),
                (12, 2, 2),
                (13, 3, 3),
                (14, 5, 2),
            ]
            for flight_number in range(flight_count)
        ],
        "first_date episode_days total_flights late_flights weather_delay_min",
        [(january(10), 2, 7, 4, 0), (january(13), 1, 3, 3, 0)],
    ),
    "unusual_airport_days": Example(
        [
            report_on(f"01-{day + 10}", origin=origin, depdelay=delay)
            for origin, day_count in [("ATL", 20), ("BOS", 19)]
            for day, delay in enumerate([5.2, 5.1, *[1] * 8, *[-1] * 10][:day_count])
        ],
        "airport_code flight_date typical_delay_min score",
        [("ATL", january(10), 0, 3.5074)],
    ),
    "airport_rolling_performance": Example(
        [
            report_on("01-01", arrdelay=16),
            report_on("01-07"),
            report_on("01-08"),
            report_on("01-28"),
            report_on("01-29"),
        ],
        "flight_date departures_7d departures_28d late_pct_7d",
        [
            (january(1), 1, 1, 100),
            (january(7), 2, 2, 50),
            (january(8), 2, 3, 0),
            (january(28), 1, 4, 0),
            (january(29), 2, 4, 0),
        ],
    ),
    "delay_by_weekday_and_hour": Example(
        [
            report(1, crsdeptime=2359, arrdelay=15),
            report(2, crsdeptime=2400, arrdelay=16),
        ],
        "day_of_week dep_hour total_flights late_flights",
        [(1, 23, 1, 0), (2, 0, 1, 1)],
    ),
    "airport_arrival_performance": Example(
        [
            report(1, arrdelay=16),
            report(2, dest=" LAX", cancelled=1),
            report(3, origin="LAX"),
        ],
        "airport_code scheduled_arrivals scheduled_departures late_arrivals avg_arr_delay_min",
        [("ATL", 0, 2, 0, None), ("LAX", 3, 1, 1, 8)],
    ),
    "airline_period_changes": Example(
        [
            report_on("01-05"),
            report_on("02-05", arrdelay=1),
            report_on("04-05"),
            report(flightdate="2022-02-05"),
        ],
        "year_month prev_month_pct prev_year_pct ytd_flights ytd_on_time_pct",
        [
            ("2021-01", None, None, 1, 100),
            ("2021-02", 100, None, 2, 50),
            ("2021-04", None, None, 3, 66.67),
            ("2022-02", None, 0, 1, 100),
        ],
    ),
    "cancellation_reasons": Example(
        [
            report(n, cancelled=n, cancellationcode=c)
            for n, c in enumerate([*"AABBCa", " D", None])
        ],
        "cancelled_flights by_carrier by_weather by_airspace by_security other_code without_code",
        [(7, 1, 2, 1, 0, 2, 1)],
    ),
    "worst_routes": Example(
        [report(dest=f"Z{n:02d}", arrdelay=20) for n in range(11)]
        + [
            report(origin="Z10", dest="ATL", arrdelay=180),
            report(2, dest="Z09", arrdelay=15),
        ],
        "route_rank route_dest late_flights share_pct",
        [(1, "Z10", 2, 50), *((n + 2, f"Z{n:02d}", 1, 5) for n in range(9))],
    ),
    "route_airline_comparison": Example(
        [
            report(1, arrdelay=10),
            report(2, origin="LAX", dest="ATL", arrdelay=20),
            report(3, reporting_airline="BB", arrdelay=60),
            report(4, reporting_airline="CC", cancelled=1),
        ],
        "airline_code share_pct route_airlines avg_arr_delay_min rivals_avg_arr_delay_min",
        [("AA", 50, 3, 15, 60), ("BB", 25, 3, 60, 15), ("CC", 25, 3, None, 30)],
    ),
    "schedule_padding": Example(
        [
            report(n, actualelapsedtime=elapsed_min)
            for n, elapsed_min in enumerate([0, 100, 120, 121, 150])
        ],
        "total_flights median_actual_min p75_actual_min within_schedule_flights",
        [(4, 120, 121, 2)],
    ),
    "aircraft_utilization": Example(
        [
            report_on(
                "01-03", 1, reporting_airline="BB", distance=10000, actualelapsedtime=90
            ),
            report_on("01-03", 2, distance=10001),
            report_on("01-04", 3, reporting_airline=None, distance=1),
            report_on("01-05", 4, reporting_airline="BB", cancelled=1),
        ],
        "main_airline legs active_days block_hours air_hours miles",
        [("AA", 3, 2, 1.5, None, 10001)],
    ),
    "reporting_gaps": Example(
        [
            report_on("01-01"),
            report_on("01-02", cancelled=1),
            report_on("01-04"),
            report_on("02-01"),
        ],
        "gap_start gap_end missing_days",
        [(january(3), january(3), 1), (january(5), january(31), 27)],
    ),
    "delivery_audit": Example(
        [
            report(),
            report(),
            report_on("02-30"),
            report_on("02-11"),
            report(file_name="second.parquet"),
        ],
        "file_name reports repeated_rows undated_rows misfiled_rows max_lag_days current_flights",
        [("first.parquet", 4, 1, 1, 1, 38, 2), ("second.parquet", 1, 0, 0, 0, 38, 1)],
    ),
    "source_reconciliation": Example(
        [report(1), report(2, arrdelay=None), report(3), report_on("02-01")],
        "year_month only_in_reports only_in_extracts agreeing differing",
        [("2021-01", 1, 2, 1, 1)],
        {
            "flight_extracts": [
                report(3),
                *(report(n, arrdelay=None) for n in (2, 2, 3, 4, 5)),
            ]
        },
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, in_background):
    def run_query(name):
        reports, columns, _, tables = EXAMPLES[name]
        input_dir = write_folder(
            tmp_path_factory.mktemp(name), flight_reports=reports, **tables or {}
        )
        rows = (
            QUERIES[name](spark, input_dir)
            .select(*columns.split())
            .toArrow()
            .to_pylist()
        )
        return sorted(tuple(row.values()) for row in rows)

    return in_background(run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    def round_floats(rows):
        return [
            tuple(round(v, 8) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    assert round_floats(results[name].result()) == round_floats(EXAMPLES[name].expected)
