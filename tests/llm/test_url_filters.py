"""Tests for filtering captures by block and allow lists as of fetch time. All URLs are synthetic."""

import random
from collections import Counter

import pytest

from skyledger.llm.url_filters import screen_captures, build_validity_intervals
from skyledger.operators import joins
from skyledger.operators.frames import create_literal_df
from tests.llm.samples import assert_columns_preserved, with_clashing_columns


def entry_table(spark, rows):
    df = create_literal_df(
        spark, rows, "list_name string, pattern string, action string, at long"
    )
    return df.selectExpr("*", "timestamp_seconds(at) AS dated_at")


def screen(spark, captures, entries):
    captures_df = create_literal_df(spark, captures, "url string, at long")
    captures_df = with_clashing_columns(
        captures_df.selectExpr("*", "timestamp_seconds(at) AS fetched_at")
    )
    return screen_captures(captures_df, entry_table(spark, entries)).collect()


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("bad", "A.test", "remove", 5),
        ("bad", "a.test", "block", 10),
        ("bad", "http://a.test/", "block", 10),
        ("bad", "a.test", "remove", 20),
        ("bad", "a.test", "block", 20),
        ("bad", "a.test", "allow", 30),
        ("bad", "a.test", "block", 900_000),
        (None, "a.test", "block", 15),
        ("bad", None, "block", 1),
        ("bad", "/path", "block", 1),
        ("bad", "b.test", "block", None),
        ("bad", "b.test", "maybe", 1),
    ]
    intervals_df = build_validity_intervals(entry_table(spark, entries)).selectExpr(
        "list_name",
        "pattern",
        "action",
        "unix_seconds(valid_from)",
        "unix_seconds(valid_to)",
    )
    assert sorted(intervals_df.collect(), key=lambda row: row[3]) == [
        ("bad", "a.test", "block", 10, 20),
        (None, "a.test", "block", 15, None),
        ("bad", "a.test", "allow", 30, 900_000),
        ("bad", "a.test", "block", 900_000, None),
    ]


def test_matching_respects_time_host_and_path_boundaries(spark):
    entries = [
        ("bad", "a.test", "block", 10),
        ("bad", "a.test", "remove", 20),
        ("good", "a.test/docs", "allow", 15),
        ("good", "b.test/ads", "allow", -5),
        ("bad", "b.test/ads", "block", -5),
    ]
    expected = {
        ("http://a.test", 9): False,
        ("http://a.test", 10): True,
        ("http://a.test", 19): True,
        ("http://a.test", 20): False,
        (" HTTPS://someone@WWW.A.Test.:8080/x?y#z", 12): True,
        ("a.test:81", 12): True,
        ("http://nota.test", 12): False,
        ("http://a.test.other.test", 12): False,
        ("http://a.test@other.test/a.test?to=a.test", 12): False,
        ("http://a.test/docs/1", 14): True,
        ("http://a.test/docs/1", 15): False,
        ("http://b.test//ads/", -5): True,
        ("http://b.test/ads?x", 10**10): True,
        ("http://b.test/adsense", 0): False,
        ("http://" + "x." * 50_000 + "a.test" + "/y" * 50_000, 12): True,
        ("http://[::1]:80/", 12): False,
        ("", 12): False,
        (None, 12): False,
        ("http://a.test", None): False,
    }
    rows = screen(spark, [*expected] * 2, entries)
    assert_columns_preserved(rows)
    assert Counter(((r.url, r.at), r.blocked) for r in rows) == Counter(
        [*expected.items()] * 2
    )


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_random_histories_match_sequential_replay(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    rng = random.Random(limit)
    patterns = ["a.test", "a.test/p", "w.a.test", "w.a.test/p"]
    timestamps = [rng.randrange(10 ** rng.randint(1, 9)) for _ in range(400)]
    actions = ["block", "allow", "remove", "remove"]
    entries = [
        (*map(rng.choice, ("xy", patterns, actions)), ts) for ts in timestamps[:200]
    ]
    captures = [(f"http://{rng.choice(patterns)}/item", ts) for ts in timestamps]

    def replay(url, fetched_at):
        sorted_entries = sorted(entries, key=lambda entry: (entry[3], entry[2]))
        state = {
            entry[:2]: entry[2]
            for entry in sorted_entries
            if entry[3] <= fetched_at and entry[1] in url
        }
        active_rules = [
            (patterns.index(p), a, name)
            for (name, p), a in state.items()
            if a != "remove"
        ]
        _, action, name = max(active_rules, default=(0, None, None))
        return action == "block", name

    rows = screen(spark, captures, entries)
    assert len(rows) == len(captures)
    assert all((row.blocked, row.list_name) == replay(row.url, row.at) for row in rows)


def test_empty_entries_or_captures(spark):
    assert [row.blocked for row in screen(spark, [("http://a.test", 1)], [])] == [False]
    assert screen(spark, [], [("bad", "a.test", "block", 1)]) == []
