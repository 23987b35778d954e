"""Test boundary values and null handling in scalar expressions, with ANSI mode on and off."""

import math
from datetime import date

import pytest

from skyledger.functions import expressions, punctuality, routes, sketches, times


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Return a helper that evaluates an expression over rows of SQL literals.

    Each row is a string of semicolon-separated values for columns a, b and c.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, *rows):
        columns = ", ".join("abc"[: rows[0].count(";") + 1])
        values = ", ".join(f"({row.replace(';', ',')})" for row in rows)
        result = session.sql(
            f"SELECT {expression} FROM VALUES {values} AS rows({columns})"
        )
        return [value for (value,) in result.collect()]

    return evaluate_expression


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    malformed = ["'2021-1-5'", "'2022-02-30'", "'2021-01-05 00:00:00'", "' 2021-01-05'"]
    invalid = ["'2021-01-05\\n'", "'0000-01-01'", "'n/a'", "''", "NULL"]
    parsed = evaluate(times.parse_date("a"), "'2024-02-29'", *malformed, *invalid)
    assert parsed == [date(2024, 2, 29)] + [None] * 9


def test_hhmm_to_minutes_converts_without_validation(evaluate):
    hhmm_values = [
        "0",
        "5",
        "1430",
        "1459",
        "2400",
        "1275",
        "-1",
        "-130",
        "NULL",
        str(2**63 - 1),
    ]
    expected_minutes = [0, 5, 870, 899, 1440, 795, -1, -90, None, None]
    assert evaluate(times.hhmm_to_minutes("a"), *hhmm_values) == expected_minutes


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        "TIMESTAMP '2023-01-01 00:00:00Z'",
        "TIMESTAMP '1969-12-31 23:59:59.5Z'",
    ]
    assert evaluate(times.utc_date("a"), *timestamps) == [
        date(2023, 1, 1),
        date(1969, 12, 31),
    ]


def test_delay_buckets(evaluate):
    cases = {
        "true; 99D": "CANCELLED",
        "NULL; -3": "EARLY",
        "false; 0": "ON_TIME",
        "false; 0.5": "MINOR_DELAY",
        "false; 15": "MINOR_DELAY",
        "false; 15.5": "MAJOR_DELAY",
        "false; 60": "MAJOR_DELAY",
        "false; 60.5": "SEVERE_DELAY",
        "false; double('NaN')": "SEVERE_DELAY",
        "false; NULL": "SEVERE_DELAY",
    }
    assert evaluate(punctuality.delay_bucket("a", "b"), *cases) == list(cases.values())


def test_null_delay_bucket_is_configurable(evaluate):
    bucket = punctuality.delay_bucket("a", "b", unknown="UNKNOWN")
    assert evaluate(bucket, "false; NULL", "false; 61") == ["UNKNOWN", "SEVERE_DELAY"]


def test_cause_mismatch_has_five_minute_tolerance(evaluate):
    cases = {
        "false; 15; 10": False,
        "false; 16; 10": True,
        "false; 4; 10": True,
        "false; 6; NULL": True,
        "false; 0; 10": False,
        "true; 16; 10": False,
        "NULL; 16; 10": False,
    }
    assert evaluate(punctuality.cause_mismatch("a", "b", ["c"]), *cases) == list(
        cases.values()
    )


def test_cancellation_code_must_match_status(evaluate):
    cases = {
        "true; NULL": True,
        "true; 'A'": False,
        "false; ''": True,
        "false; NULL": False,
        "NULL; NULL": False,
        "NULL; 'A'": False,
    }
    assert evaluate(punctuality.cancel_code_mismatch("a", "b"), *cases) == list(
        cases.values()
    )


def test_route_key_ignores_direction(evaluate):
    key = routes.route_key(*routes.route_ends("a", "b").values())
    pairs = ["'ATL'; 'LAX'", "'LAX'; 'ATL'", "NULL; 'LAX'", "NULL; NULL"]
    assert evaluate(key, *pairs) == ["ATL→LAX", "ATL→LAX", "LAX", ""]


def test_haversine_handles_antipodal_and_identical_points(evaluate):
    miles = evaluate(
        routes.haversine_miles("a", "0", "b", "c"), "10; -10; 180", "10; 10; 0"
    )
    assert miles == pytest.approx([math.pi * routes.EARTH_RADIUS_MILES, 0])


def test_parse_number_accepts_only_decimal_strings(evaluate):
    literals = ["' -1.5 '", "'.5e1'", "'12d'", "'1,5'", "'NaN'", "r'\\N'", "''"]
    assert (
        evaluate(expressions.parse_number("a"), *literals) == [-1.5, 5.0] + [None] * 5
    )


def test_percentages_round_half_up(evaluate):
    ratios = ["23; 4000", "201; 20000", "1; 3", "1; 0"]
    assert evaluate(expressions.rounded_percentage("a", "b"), *ratios) == [
        0.58,
        1.01,
        33.33,
        None,
    ]


def test_label_of_greatest_returns_first_label_on_ties(evaluate):
    label = expressions.label_of_greatest({"A": "a", "B": "b"})
    assert evaluate(label, "1; 2", "2; 2", "NULL; -1", "NULL; NULL") == [
        "B",
        "A",
        "B",
        None,
    ]


def test_quote_literal_escapes_quotes_and_backslashes(evaluate):
    text = "it's a \\N \\' mess"
    assert evaluate(expressions.quote_literal(text), "1") == [text]


def test_percentiles_sort_nan_last(evaluate):
    percentiles_expr = (
        f"array({', '.join(sketches.approx_percentiles('a', 0.25, 0.5, 0.75, 0.76))})"
    )
    [[*quartiles, highest]] = evaluate(
        percentiles_expr, "double('NaN')", "2", "double('inf')", "NULL", "1"
    )
    assert quartiles == [1, 2, math.inf]
    assert math.isnan(highest)
