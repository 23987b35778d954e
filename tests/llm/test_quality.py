"""Tests for quality counts (against a brute-force reference) and per-group thresholds."""

import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import quality, quantiles, tables
from skyledger.llm.queries import quality_verdicts
from skyledger.operators.frames import create_literal_df
from tests.comparison import STATEMENTS, assert_tables_equal
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_brute_force(odd_docs):
    assessed_df = quality.assess_quality(
        quality.add_text_counts(odd_docs.withColumn("KEPT", F.lit("stale")))
    )
    rows = assessed_df.collect()
    assert len(rows) == len(edge_case_rows())
    assert_columns_preserved(rows)
    for row in rows:
        assert tuple(
            row[name] for name in quality.COUNT_COLUMNS[:5]
        ) == reference_counts(row.text or "")
        assert row.kept == (row.source != "odd" and row.text is not None)
    assert not re.search(
        "Python|Arrow|Pandas", assessed_df._jdf.queryExecution().toString()
    )


def test_base_rule_boundary_values(spark):
    def make_text(unique_words):
        return (
            "a b c d e " + " ".join(f"w{i}" for i in range(unique_words)) + " a b c d e"
        )

    texts = [
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10",
        make_text(40),
        make_text(39),
        "z " * 6,
    ]
    rows = (
        quality.add_text_counts(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_repeat_words for row in rows] == [0, 0, 10, 10, 6]
    assert [row.base_failed for row in rows] == [True, False, False, True, True]


def test_thresholds_adapt_to_source_and_fall_back_to_language(spark):
    def make_symbol_heavy_text(seed):
        return generate_text(seed, words=36).replace(" ", "# ")

    rows = [(i, generate_text(i, words=36), "aa", "web") for i in range(250)]
    rows += [(1000 + i, make_symbol_heavy_text(i), "aa", "code") for i in range(60)]
    rows += [(2000 + i, make_symbol_heavy_text(i), "bb", "code") for i in range(60)]
    probes = {
        -1: ("aa", "web"),
        -2: ("aa", "code"),
        -3: ("aa", "tiny"),
        -4: ("bb", "tiny"),
    }
    rows += [
        (doc_id, make_symbol_heavy_text("probe"), *group)
        for doc_id, group in probes.items()
    ]
    counts_df = quality.add_text_counts(documents(spark, rows))
    failed_df = (
        quality.assess_quality(counts_df)
        .where("NOT kept")
        .select("doc_id", "failed_traits")
    )
    assert dict(failed_df.collect()) == {-1: "symbols_per_word", -3: "symbols_per_word"}

    thresholds = quality.fit_thresholds(
        quality.build_metric_sketches(counts_df.where("source = 'web'"))
    )
    unseen_df = documents(
        spark,
        [
            (1, generate_text(1), "cc", "new"),
            (2, make_symbol_heavy_text(2), "cc", "new"),
        ],
    )
    assessed_df = quality.apply_thresholds(
        quality.add_text_counts(unseen_df), thresholds
    )
    assert dict(assessed_df.select("doc_id", "kept").collect()) == {1: True, 2: False}


def test_sketches_merge_exactly_and_estimate_quantiles_within_one_percent(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 900), np.zeros(100))
    rows = [(0, i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    df = create_literal_df(spark, rows, "whole int, part int, value double")
    merged_df = quantiles.merge(
        quantiles.build_sketches(df, ["whole", "part"], df.value), ["whole"]
    )
    assert_tables_equal(merged_df, quantiles.build_sketches(df, ["whole"], df.value))
    actual = quantiles.estimate_quantiles(
        merged_df, ["whole"], low=0.1, middle=0.5, high=0.99
    ).first()
    expected = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert actual[1:] == pytest.approx((1000, *expected), rel=0.01)


def test_empty_input(no_docs):
    assert quality.assess_quality(quality.add_text_counts(no_docs)).collect() == []


def test_sample_corpus_matches_reference_sql_and_labels(spark, medium_dir):
    assessed_df = quality_verdicts(spark, medium_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(STATEMENTS.sql("quality_counts")).to_arrow_table()
    assert_tables_equal(assessed_df.select(*expected.column_names), expected)
    labelled_df = assessed_df.where("NOT base_failed").join(
        tables.labels(spark, medium_dir), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
