"""Tests for character n-gram models: parity with a reference model, held-out accuracy and rejection."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import kneser_ney, tables
from skyledger.llm.language import identify_languages, train_identifier
from skyledger.llm.queries import language_predictions
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)

TRAINING_TEXTS = [generate_text(seed, words=30) for seed in range(5)]


def char_ngrams(text):
    padded = "   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_cross_entropy(training_texts, text):
    counts_by_order = [
        Counter(ngram for doc in training_texts for ngram in char_ngrams(doc))
    ]
    while len(counts_by_order) < 4:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def probability(ngram):
        if not ngram:
            return 1 / (2**15 - 1)
        ngram_counts = counts_by_order[len(ngram) - 1]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        n1, n2 = (
            1 + list(ngram_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        discounted_count = max(ngram_counts[ngram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in char_ngrams(text)])


@pytest.fixture(scope="module")
def counts(spark):
    return kneser_ney.count_ngrams(
        documents(spark, enumerate(TRAINING_TEXTS)), ["lang"]
    )


def test_cross_entropy_matches_reference(counts):
    model = kneser_ney.estimate_models(counts, 10_000)["aa"]
    texts = [
        generate_text(9, words=20),
        generate_text(9, words=10, lang="bb"),
        "Ka, 42 Жук!",
    ]
    lengths, entropies, _ = kneser_ney.compute_cross_entropies(
        texts, [model], kneser_ney.symbol_table()
    )
    assert entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(TRAINING_TEXTS, t) for t in texts]
    )
    assert lengths.tolist() == [len(char_ngrams(text)) for text in texts]


def test_model_over_broadcast_limit_keeps_all_ngrams_and_sums_to_one(counts):
    model = kneser_ney.estimate_models(counts, 100)["aa"]
    training_ngrams = {
        ngram[i:]
        for text in TRAINING_TEXTS
        for ngram in char_ngrams(text)
        for i in range(4)
    }
    assert (
        len(model.grams) == len(training_ngrams) > 100
        and (np.diff(model.grams) > 0).all()
    )
    for ngram in kneser_ney.hash_ngrams("kalo zq", kneser_ney.symbol_table()):
        continuations = ngram >> 15 << 15 | np.arange(1, 2**15)
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_joined_models_match_reference_despite_rare_languages(spark):
    rare_language_rows = [(10 + i, "zzz", f"stray{i}") for i in range(9)]
    identifier = train_identifier(
        documents(spark, [*enumerate(TRAINING_TEXTS), *rare_language_rows]), 100
    )
    texts = [generate_text(9, words=20), f"{generate_text(8, words=40)} 42 Жук!"]
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), identifier).collect()
    )
    expected = [reference_cross_entropy(TRAINING_TEXTS, text) for text in texts]
    assert [row.cross_entropy for row in rows] == pytest.approx(expected)
    for unscorable_rows in ([], [(1, None), (2, "7")]):
        rows = identify_languages(
            documents(spark, unscorable_rows), identifier
        ).collect()
        assert [row[-4:] for row in rows] == [("und", 0, None, True)] * len(
            unscorable_rows
        )


@pytest.fixture(scope="module")
def identifier(odd_docs):
    return train_identifier(odd_docs)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    texts = [
        generate_text("new", words=25, lang=lang) for lang in ("aa", "bb", "cc")
    ] + ["Жил-был кот"]
    docs = documents(spark, [(i, text, "bb", "web") for i, text in enumerate(texts)])
    rows = identify_languages(docs, identifier).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[:2]] == ["aa", "bb"]
    assert [row.rejected for row in rows] == [False, False, True, True]
    assert all(
        row.lang_pred in ("aa", "bb") and (row.score < 0.5) == row.rejected
        for row in rows
    )


def test_accepts_text_mixing_known_languages(spark, identifier):
    texts = [
        f"{generate_text(1, words=300 - quoted_words)} {generate_text(2, quoted_words, 'bb')}"
        for quoted_words in (100, 200)
    ]
    rows = identify_languages(documents(spark, enumerate(texts)), identifier).collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("aa", False),
        ("bb", False),
    ]


def test_handles_edge_case_documents(odd_docs, identifier):
    rows = identify_languages(odd_docs, identifier).collect()
    assert len(rows) == len(edge_case_rows())
    assert_columns_preserved(rows)
    for row in rows:
        assert 0 <= row.score <= 1
        if not any(map(str.isalpha, row.text or "")):
            assert row[-4:] == ("und", 0, None, True)
        elif row.source != "odd":
            assert (row.lang_pred, row.rejected) == (row.lang or "aa", False)


def test_joined_and_broadcast_models_return_same_rows(
    odd_docs, identifier, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_JOINED_BLOCK_SIZE", 100_000)
    joined, broadcast = (
        identify_languages(odd_docs, model).orderBy("doc_id", "text").collect()
        for model in (train_identifier(odd_docs, broadcast_ngrams=0), identifier)
    )
    assert joined[0].asDict().keys() == broadcast[0].asDict().keys()
    assert [tuple(row) for row in joined] == [
        pytest.approx(tuple(row)) for row in broadcast
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "kalo", None, None)], ["und"]),
        ([(1, "kalo"), (2, "7")], ["aa", "und"]),
    ],
    ids=["empty", "unlabelled", "one word"],
)
def test_handles_minimal_training_data(spark, rows, expected):
    docs = documents(spark, rows)
    predictions = identify_languages(docs, train_identifier(docs)).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, lang == "und") for lang in expected
    ]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = dict(
        tables.documents(spark, medium_dir).select("doc_id", "lang").collect()
    )
    held_out = language_predictions(spark, medium_dir).filter("held_out").collect()
    assert 200 < len(held_out) < 300
    assert (
        np.mean([r.lang_pred == labels[r.doc_id] and not r.rejected for r in held_out])
        > 0.99
    )
