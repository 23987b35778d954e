"""Test generic operators against brute-force results, using small slices to cover boundaries."""

import random
from itertools import groupby

import pytest

from skyledger.operators.expectations import count_rule_results, with_failed_rules
from skyledger.operators.joins import null_safe_join, join_dimension
from skyledger.operators.latest import latest_per_key
from skyledger.operators.least_squares import fit_least_squares
from skyledger.operators.range_counts import count_in_range
from skyledger.operators.timeline import (
    forward_asof_join,
    merge_intervals,
    assign_run_ids,
    add_overlapping_slices,
)


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_is_independent_of_partitioning(spark, partitions):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        (None, None, "x"),
        (None, 0, "y"),
    ] * 2
    df = spark.createDataFrame(rows, "key string, time int, tie string").repartition(
        partitions
    )
    latest = latest_per_key(df, ["key"], ["time", "tie"]).orderBy("key")
    assert latest.collect() == [(None, 0, "y"), ("a", 2, "b")]


def test_null_keys_match_in_null_safe_join_but_not_dimension_join(spark):
    left = spark.createDataFrame([(None,), ("a",), ("b",)], "code string")
    right = spark.createDataFrame(
        [(None, 0), ("a", 1), ("a", 2)], "code string, value int"
    )
    joined = null_safe_join(left, right, ["code"], "left").orderBy("code", "value")
    assert joined.collect() == [(None, 0), ("a", 1), ("a", 2), ("b", None)]
    enriched = join_dimension(left, right, "code", "code", "its_").orderBy(
        "code", "its_value"
    )
    assert enriched.collect() == [(None, None), ("a", 1), ("a", 2), ("b", None)]


def test_null_rule_results_count_as_failures(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "x int")
    rules = {"positive": "x > 0", "known": "x IS NOT NULL"}
    assert count_rule_results(df, rules).collect() == [
        ("positive", 1, 2),
        ("known", 2, 1),
    ]
    failed_rules = dict(with_failed_rules(df, rules).collect())
    assert failed_rules == {1: "", -1: "positive", None: "positive,known"}


@pytest.mark.parametrize("width", [2, 50])
def test_sliced_window_matches_unpartitioned_window(spark, width):
    times = random.Random(width).choices(range(-100, 100), k=150)
    df = spark.createDataFrame([(time,) for time in times], "time long")
    count_expr = """count(*) OVER (
        PARTITION BY time_slice ORDER BY time RANGE BETWEEN 7 PRECEDING AND 3 FOLLOWING)"""
    counts = add_overlapping_slices(df, "time", width, 7, 3).selectExpr(
        "time", count_expr, "is_copy"
    )
    expected = [
        (t, sum(t - 7 <= other <= t + 3 for other in times), False) for t in times
    ]
    assert sorted(counts.filter("NOT is_copy").collect()) == sorted(expected)


@pytest.mark.parametrize("width", [1, 16, 10_000])
def test_forward_asof_join_matches_across_empty_slices(spark, width):
    rng = random.Random(width)
    rows = [
        (n, rng.choice(["a", "b", None]), rng.randrange(-60, 60), rng.random() < 0.15)
        for n in range(300)
    ]
    df = spark.createDataFrame(rows, "id int, key string, time long, offered boolean")
    matched = forward_asof_join(
        df,
        ["key"],
        "time",
        seeks="NOT offered",
        offers="offered",
        payload=["id"],
        width=width,
    )
    expected = {
        n: min(
            (
                (t, m)
                for m, k, t, eligible in rows
                if eligible and k == key and t > time
            ),
            default=None,
        )
        for n, key, time, is_candidate in rows
        if not is_candidate
    }
    assert dict(matched.select("id", "next").collect()) == expected


def test_runs_end_at_gaps(spark):
    periods = spark.createDataFrame(
        [("a", n) for n in (1, 2, 4, 5, 6, 9)], "key string, n int"
    )
    rows = assign_run_ids(periods, ["key"], "n").orderBy("n").collect()
    runs = [[row.n for row in run] for _, run in groupby(rows, lambda row: row.run)]
    assert runs == [[1, 2], [4, 5, 6], [9]]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_intervals_merge_within_max_gap(spark, width):
    spans = [(-9, -9), (0, 30), (0, 1), (5, 6), (20, 21), (33, 33), (37, 40), (43, 43)]
    intervals = spark.createDataFrame(
        [("a", start, finish, 1) for start, finish in spans],
        "key string, start long, finish long, parts long",
    )
    merged = merge_intervals(intervals, ["key"], gap=3, width=width, parts="sum")
    assert sorted(merged.collect()) == [
        ("a", -9, -9, 1),
        ("a", 0, 33, 5),
        ("a", 37, 43, 2),
    ]


@pytest.mark.parametrize("span", [1, 9, 10, 136])
def test_range_counts_match_brute_force(spark, span):
    rng = random.Random(span)
    levels = [None, -1.5, 0.0, 1.0, 2.0, 7.0]
    rows = [
        (
            n,
            rng.choice("ab"),
            n % 2 == 0,
            rng.randrange(-150, 150),
            rng.choice(levels),
            n % 3 + 1,
        )
        for n in range(900)
    ]
    schema = (
        "id int, key string, is_probe boolean, time long, level double, weight long"
    )
    df = spark.createDataFrame(rows, schema)
    counts = count_in_range(df, ["key"], span, ["weight"], "weight")
    totals = counts.groupBy("id").sum("in_span_weight", "below")

    expected = []
    probes = df.filter("is_probe").collect()
    points = df.filter("NOT is_probe").collect()
    for probe in probes:
        in_range = [
            p for p in points if p.key == probe.key and 0 <= p.time - probe.time < span
        ]
        below = [
            p
            for p in in_range
            if None not in (p.level, probe.level) and p.level < probe.level
        ]
        if in_range:
            expected.append(
                (
                    probe.id,
                    *(sum(p.weight for p in subset) for subset in (in_range, below)),
                )
            )
    assert sorted(totals.collect()) == sorted(expected)


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "1e9 + id AS a", "2D * id AS twice", "5D AS constant", "id % 7 / 1e6 AS tiny"
    )
    df = df.selectExpr("*", "3 + 0.5 * twice - 2e6 * tiny AS y")
    model = fit_least_squares(df, "y", ["a", "twice", "constant", "tiny"])
    for y, estimate in df.select("y", model.estimate()).collect():
        assert estimate == pytest.approx(y, abs=1e-5)
    assert fit_least_squares(df.limit(0), "y", ["a"]) is None
