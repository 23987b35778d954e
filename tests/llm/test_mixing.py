"""Tests that sampling rates meet their targets and the classifier generalises to held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.errors import ConvergenceError
from skyledger.llm import mixing, tables
from skyledger.llm.domains import classify, train_classifier
from skyledger.llm.queries import (
    balance_domains,
    train_corpus_classifier,
    mixture_rates,
)
from skyledger.llm.softmax import SparseColumns, fit_softmax
from skyledger.operators.frames import create_literal_df
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

COLUMNS = "doc_id long, n_terms long, posteriors array<double>"


def collect_sampling_rates(spark, rows, targets, **options):
    classified_df = create_literal_df(spark, rows, COLUMNS).coalesce(2)
    rate_rows = mixing.fit_sampling_rates(
        with_clashing_columns(classified_df), "abc", targets, **options
    ).collect()
    assert_columns_preserved(rate_rows)
    return np.array([row.rate for row in sorted(rate_rows, key=lambda row: row.doc_id)])


def test_soft_assignment_rates_meet_targets_that_per_domain_rates_miss(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 500)
    tokens = rng.integers(1, 900, 500)
    targets = tokens.sum() * np.array([0.2, 0.3, 0.3])
    rows = list(zip(range(500), tokens.tolist(), posteriors.tolist()))
    rates = collect_sampling_rates(spark, rows, dict(zip("abc", targets)))
    assert rates.min() >= 0 and rates.max() <= 4
    assert rates * tokens @ posteriors == pytest.approx(targets, rel=0.005)
    naive_rates = (targets / (tokens @ posteriors))[posteriors.argmax(axis=1)]
    assert naive_rates * tokens @ posteriors != pytest.approx(targets, rel=0.1)
    with pytest.raises(ConvergenceError):
        collect_sampling_rates(spark, rows, dict(zip("abc", targets)), max_steps=1)


def test_rates_are_clipped_to_bounds_and_zero_for_empty_or_null_rows(spark):
    rows = [
        (1, 100, [1, 0, 0]),
        (1, 100, [1, 0, 0]),
        (2, 10, [0, 1, 0]),
        (3, 50, [0, 0, 1]),
    ]
    rows += [(4, 0, [1, 0, 0]), (5, None, [1, 0, 0]), (6, 9, None)]
    rates = collect_sampling_rates(spark, rows, {"a": 50, "b": 1000}, max_rate=3.0)
    assert rates == pytest.approx([0.25, 0.25, 3, 0, 0, 0, 0])
    with pytest.raises(ValueError, match="unknown"):
        collect_sampling_rates(spark, rows, {"d": 1})


def test_tempered_targets():
    assert mixing.compute_tempered_targets({"a": 900, "b": 100}, 0.4) == pytest.approx(
        {"a": 300, "b": 100}
    )
    assert mixing.compute_tempered_targets({"a": 0.0}) == {"a": 0}


def test_max_feasible_targets_are_limited_by_smallest_non_negligible_domain():
    assert mixing.compute_max_feasible_targets(
        {"a": 900, "b": 100}, 2
    ) == pytest.approx({"a": 600, "b": 200})
    with_tiny_domains = mixing.compute_max_feasible_targets(
        {"a": 900, "b": 100, "c": 1, "d": 0}, 1
    )
    assert with_tiny_domains == pytest.approx({"a": 300, "b": 100, "c": 1, "d": 0})
    assert mixing.compute_max_feasible_targets({"a": 0.0}, 1) == {"a": 0}


@pytest.mark.parametrize(
    ("second", "expected"), [("toxic", [1, 0]), ("bb", [2 / 3, 1])]
)
def test_balancing_downsamples_only_as_much_as_weights_require(spark, second, expected):
    classified_df = create_literal_df(
        spark, [(1, 900, [1, 0]), (2, 400, [0, 1])], COLUMNS
    )
    rows = sorted(balance_domains(classified_df, ["aa", second]).collect())
    assert [row.rate for row in rows] == pytest.approx(expected)


def test_balancing_keeps_all_documents_when_unlabelled(spark):
    classified_df = create_literal_df(spark, [(i, 10, [1]) for i in range(20)], COLUMNS)
    assert [
        row.copies for row in balance_domains(classified_df, ["unlabelled"]).collect()
    ] == [1] * 20


def test_copy_counts_are_unbiased_and_deterministic(spark):
    rates_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "array(0, .3, 1, 2.5)[id % 4] * 1D rate"
    )
    sampled_df = mixing.sample_copy_counts(rates_df)
    counts_by_rate = dict(mixing.resample(sampled_df).groupBy("rate").count().collect())
    assert counts_by_rate == pytest.approx({0.3: 1500, 1: 5000, 2.5: 12_500}, abs=120)
    assert sampled_df.exceptAll(
        mixing.sample_copy_counts(rates_df.repartition(3))
    ).isEmpty()


def test_classifies_edge_case_documents(spark, odd_docs):
    rows = [(doc_id, lang) for doc_id, _, lang, _ in edge_case_rows()[:40]]
    rows += [rows[0], (None, "aa"), (41, None), (999, "absent")]
    labels = create_literal_df(spark, rows, "doc_id long, domain string")
    classifier = train_classifier(odd_docs, labels, max_examples=30)
    assert classifier.domains == ["aa", "bb"]
    assert_columns_preserved(predictions := classify(odd_docs, classifier).collect())
    assert len(predictions) == len(edge_case_rows())
    for row in predictions:
        assert sum(row.posteriors) == pytest.approx(1)
        assert (
            row.source != "web"
            or row.doc_id == 1
            or row.posteriors[row.lang == "bb"] > 0.5
        )


def test_classifier_falls_back_to_single_domain_without_labels(spark, odd_docs):
    labels = create_literal_df(spark, [], "doc_id long, domain string")
    classifier = train_classifier(odd_docs, labels)
    assert classifier.priors == {"unlabelled": 1}
    assert all(
        row.posteriors == [1] for row in classify(odd_docs, classifier).collect()
    )


def test_detects_held_out_toxic_documents(spark, medium_dir):
    docs = tables.documents(spark, medium_dir)
    labels = tables.labels(spark, medium_dir)
    classifier = train_corpus_classifier(docs, labels.filter("doc_id % 4 <> 0"))
    predicted_toxic = F.col("posteriors")[classifier.domains.index("toxic")] > 0.5
    held_out_df = classify(docs, classifier).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg(predicted_toxic.cast("int"))).collect()
    )
    assert positive_rates[1] > 0.7 and positive_rates[0] < 0.03


def test_detects_toxicity_in_minority_language(spark):
    # Synthetic tokens: "grr" plus a suffix, and "bah", represent toxic terms in two languages.
    toxic_terms = " ".join(
        f"grr{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
    )
    doc_specs = (
        [("aa", "")] * 12
        + [("aa", toxic_terms)] * 4
        + [("bb", "")] * 3
        + [("bb", "bah")]
    )
    rows = list(enumerate(doc_specs * 10))
    texts = [
        (i, f"{generate_text(i, 30, lang)} {toxic_text}", lang)
        for i, (lang, toxic_text) in rows
    ]
    docs = documents(spark, texts)
    label_rows = [
        (i, "toxic" if toxic_text else lang) for i, (lang, toxic_text) in rows
    ]
    labels = create_literal_df(spark, label_rows[:160], "doc_id long, domain string")
    classifier = train_classifier(docs, labels)
    predictions = sorted(classify(docs.filter("doc_id >= 160"), classifier).collect())
    assert [
        (r.doc_id, classifier.domains[np.argmax(r.posteriors)]) for r in predictions
    ] == label_rows[160:]


def test_posteriors_equal_priors_when_examples_have_no_terms(spark):
    docs = documents(spark, enumerate([None, "", " ", ""]))
    labels = create_literal_df(
        spark, list(enumerate("aaab")), "doc_id long, domain string"
    )
    predictions = classify(docs, train_classifier(docs, labels)).collect()
    assert [row.posteriors for row in predictions] == [
        pytest.approx([0.75, 0.25], abs=0.005)
    ] * 4


def test_softmax_weights_satisfy_l1_optimality_conditions():
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.3, (400, 600))
    labels = (rng.normal(size=(3, 400)) @ (counts - 0.3)).argmax(axis=0)
    columns, rows = np.nonzero(counts)
    features = SparseColumns(np.bincount(columns), rows, counts[columns, rows])
    weights = np.array(
        [np.bincount(*fit, 401) for fit in fit_softmax(features, labels, 0.005, 0)]
    )
    exp_logits = np.exp(weights[:, :-1] @ counts + weights[:, -1:])
    residuals = exp_logits / exp_logits.sum(axis=0) - np.eye(3)[:, labels]
    gradients = residuals @ counts.T / 600 / counts.std(axis=1)
    signs = np.sign(weights[:, :-1])
    assert gradients[signs != 0] == pytest.approx(-0.005 * signs[signs != 0], abs=2e-4)
    assert (
        np.abs(gradients).max() < 0.0052 and np.abs(residuals.mean(axis=1)).max() < 2e-4
    )
    with pytest.raises(ConvergenceError):
        fit_softmax(features, labels, 0.005, 0, max_passes=1)


def test_sample_corpus_is_rebalanced(spark, medium_dir):
    by_domain = mixture_rates(spark, medium_dir).groupBy("domain")
    rates = dict(by_domain.agg(F.expr("sum(rate * n_terms) / sum(n_terms)")).collect())
    assert max(rates["toxic"], rates["low_quality"]) < 0.02
    assert 0.25 < rates["en"] < min(rates["de"], rates["fr"], rates["es"]) <= 1
