"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm.token_counts import TokenTree, apply_edits, count_tokens
from skyledger.llm.vocabularies import make_token_counter, resolve_vocabulary_path
from skyledger.sources.scratch import materialize
from tests.llm.samples import assert_columns_preserved, documents, edge_case_rows

FRAGMENTS = [*"  \n\n\t\r'st.!7é\u00a0\x1c\x85\u2003😀", " the", "ll", "ing", "word "]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
EDITS = "array<struct<start: int, length: int, replacement: string>>"


@pytest.fixture(scope="module")
def rank_file():
    return resolve_vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def count(rank_file):
    return make_token_counter(rank_file.read_bytes())


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 30), TEXTS)),
    st.integers(1, 9),
)
def test_token_count_stays_exact_after_arbitrary_edits(count, text, edits, leaf_chars):
    tree = TokenTree.build(text, count, leaf_chars)
    for offset, length, replacement in edits:
        start = offset % (len(text) + 1)
        end = min(start + length, len(text))
        text = text[:start] + replacement + text[end:]
        tree.replace(text, start, end, count, leaf_chars)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))
    for node in range(1, len(tree.tokens) // 2):
        assert tree.tokens[node] == tree.tokens[2 * node] + tree.tokens[2 * node + 1]


def test_counts_tokens_in_very_long_whitespace_run(count):
    assert (
        TokenTree.build("a" + " " * 1_200_000 + "b", count, 128).tokens[1] == 1_200_001
    )


def test_edits_update_persisted_trees_for_edge_case_documents(
    odd_docs, rank_file, count
):
    persisted_df = materialize(count_tokens(odd_docs, rank_file))
    edits_sql = """array(
        (5, 3, ' new  text'), (-4, 5, NULL), (NULL, 1, 'x'), (999999, NULL, '!'), NULL)"""
    before = F.struct("text", "n_tokens")
    edits_df = persisted_df.withColumns(
        {"edits": F.expr(edits_sql).cast(EDITS), "before": before}
    )
    rows = apply_edits(edits_df, rank_file).collect()
    assert len(rows) == len(edge_case_rows())
    assert_columns_preserved(rows)
    for row in rows:
        text = row.before.text or ""
        assert row.text == (text[:5] + " new  text" + text[8:])[1:] + "!"
        assert (row.before.n_tokens, row.n_tokens) == (count(text), count(row.text))
        assert row.reencoded_chars < 600 or " " not in text


def test_rebuilds_missing_or_stale_tree(spark, rank_file, count):
    counts_df = count_tokens(documents(spark, [(1, "short"), (2, "short")]), rank_file)
    overrides = {
        "text": F.lit("a rather longer text"),
        "token_tree": F.when(F.col("doc_id") == 1, F.col("token_tree")),
        "edits": F.lit(None).cast(EDITS),
    }
    rows = apply_edits(counts_df.withColumns(overrides), rank_file).collect()
    assert [(row.n_tokens, row.reencoded_chars) for row in rows] == [(4, 20), (4, 20)]


def test_empty_input(no_docs, rank_file):
    counts_df = count_tokens(no_docs, rank_file).withColumn(
        "edits", F.lit(None).cast(EDITS)
    )
    assert apply_edits(counts_df, rank_file).collect() == []
