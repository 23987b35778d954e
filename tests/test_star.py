"""Tests that the star schema has one fact row per flight and stable surrogate keys."""

from skyledger.plans import star
from skyledger.schema import FLIGHT_KEY
from tests.comparison import STATEMENTS, assert_tables_equal, run_sql
from tests.samples import airport, airports_frame, report, reports_frame, utc


def test_incremental_loads_preserve_surrogate_keys(spark, warehouse):
    airports_df = airports_frame(
        spark, [airport("ATL", name=name) for name in ("b", "B", None)]
    )
    first_batch = [
        report(1, reporting_airline="MM"),
        report(2, tail_number="", origin=None),
    ]
    second_batch = [
        report(1, reporting_airline="MM", tail_number="A1", landed_at=utc(2021, 3, 1)),
        report(2, tail_number="Z9", origin=None, landed_at=utc(2021, 1, 9)),
        report(3, reporting_airline="BB", dest=" ABQ"),
    ]
    for reports in (first_batch, second_batch):
        star.load_star(warehouse, reports_frame(spark, reports), airports_df)
    assert [
        row[6:] for row in star.read_star(warehouse).orderBy("flight_number").collect()
    ] == [
        (2, 2, 1, 2, "MM", "A1", "ATL", "LAX", "B", None),
        (1, 0, 0, 2, "AA", None, None, "LAX", None, None),
        (3, 1, 1, 3, "BB", "N1", "ATL", "ABQ", "B", None),
    ]
    tables = [star.FLIGHT_FACTS, *star.DIMENSIONS]
    snapshots = list(map(warehouse.current, tables))
    star.load_star(
        warehouse, reports_frame(spark, second_batch + first_batch), airports_df
    )
    assert list(map(warehouse.current, tables)) == snapshots


def test_edge_case_flights_round_trip_through_star_schema(spark, awkward_dir):
    flights_df = star.flight_star_schema(spark, awkward_dir)
    key_sql = ", ".join(FLIGHT_KEY)
    latest_reports_sql = f"""
        SELECT {key_sql}, arr_delay, airline_code AS airline, nullif(tail_number, '') AS aircraft,
            trim(origin_code, ' ') AS origin_airport, trim(dest_code, ' ') AS dest_airport
        FROM ({STATEMENTS.sql("every_report")})
        QUALIFY recency = min(recency) OVER (PARTITION BY {key_sql})"""
    expected = run_sql(latest_reports_sql, awkward_dir)
    assert_tables_equal(flights_df.select(*expected.column_names), expected)
