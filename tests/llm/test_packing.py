"""Tests that sequence packing preserves every document's tokens and adds little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import packing_plan, tables
from skyledger.llm.packing import (
    build_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from skyledger.llm.queries import PACKING_VOCABULARY, packed_pieces
from skyledger.llm.vocabularies import (
    make_id_encoder,
    pack_ids,
    resolve_vocabulary_path,
)
from skyledger.operators.frames import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    edge_case_rows,
    with_clashing_columns,
)

FRAGMENTS = [*"aBsté ÿß\n\t'.,!#*7×\u0301\u00a0\x1cİΣ漢", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(PACKING_VOCABULARY)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("file_name", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file_name):
    tokenizer_json = resolve_vocabulary_path(file_name).read_text(encoding="utf-8")
    encode = make_id_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=1000, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.sampled_from(FRAGMENTS + EDGE_CASE_TEXTS[1:-1]) | st.text(max_size=2)
        )
    )
    def assert_encodings_match(parts):
        text = "".join(parts)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == pack_ids(expected)

    assert_encodings_match()


@pytest.mark.parametrize("slope", [0, 0.1, -0.1])
def test_repeat_counts_satisfy_least_squares_optimality_conditions(slope):
    histogram = (
        np.random.default_rng(0).random(65) * 1e6 * np.exp(slope * np.arange(65))
    ).round()
    combinations = np.array(list(packing_plan.exact_combinations(64, 3)))
    assert (
        len(combinations) == round(67**2 / 12)
        and (combinations.sum(axis=1) == 64).all()
    )
    usage = np.array(
        [np.bincount(combination, minlength=65)[1:] for combination in combinations]
    )
    selected, repeats = packing_plan.solve_repeat_counts(combinations, histogram)
    gains = usage @ (histogram[1:] - repeats @ usage[selected]) / histogram.max()
    assert (
        (repeats >= 0).all()
        and gains.max() <= 1e-6
        and np.abs(gains[selected]).max() < 1e-6
    )


@pytest.mark.parametrize(("median", "scale"), [(5, 1), (40, 1), (40, 10**7)])
def test_patterns_cover_each_chunk_once_with_little_padding(median, scale):
    sizes = (
        np.random.default_rng(1).lognormal(np.log(median), 0.8, 20_000).astype(int)
        % 128
        + 1
    )
    histogram = np.bincount(sizes, minlength=129) * scale
    patterns = packing_plan.plan_patterns(histogram, 3)
    packed_counts = np.zeros_like(histogram)
    for pattern, repeats in patterns:
        assert sum(size * count for size, count in pattern.items()) <= 128
        packed_counts[list(pattern)] += np.array(list(pattern.values())) * repeats
    assert (packed_counts == histogram).all() and len(patterns) < 500
    assert sizes.sum() * scale > 0.995 * 128 * sum(repeats for _, repeats in patterns)


def test_edge_case_documents_round_trip_through_packing(odd_docs, token_ids):
    chunks_df = tokenize_and_chunk(
        odd_docs, resolve_vocabulary_path(PACKING_VOCABULARY), 128, 1
    )
    assigned_df = assign_chunks_to_sequences(
        with_clashing_columns(chunks_df), 128, grain=1
    )
    assert_columns_preserved(assigned_df.collect())
    sequences = build_sequences(assigned_df, 128, pad_id=9).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    actual = Counter()
    for row in sequences:
        *chunks, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        assert len(row.ids) == 4 * 128 and (padding == 9).all()
        actual.update(
            (doc_id, tuple(chunk)) for doc_id, chunk in zip(row.doc_ids, chunks)
        )
    tokenized_docs = [
        (doc_id, token_ids(text)) for doc_id, text, *_ in edge_case_rows()
    ]
    chunk_starts = [
        (doc_id, ids, start)
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 128)
    ]
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + 128])) for doc_id, ids, start in chunk_starts
    )


@pytest.mark.parametrize("window", [2049, 131_072])
def test_large_and_unaligned_windows_are_filled_without_overflow(spark, window):
    lengths = (
        np.random.default_rng(2).lognormal(np.log(window / 4), 1, 3000).astype(int)
        % window
    )
    rows = [
        (i, 0, int(length) + 1) for i, length in enumerate([*lengths, window - 1, 0])
    ]
    assigned_df = assign_chunks_to_sequences(
        create_literal_df(spark, rows, "doc_id long, start long, length long"), window
    )
    sequence_lengths = [
        total for _, total in assigned_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert (
        sum(sequence_lengths) == sum(row[2] for row in rows)
        and max(sequence_lengths) == window
    )
    assert sum(sequence_lengths) > 0.98 * window * len(sequence_lengths)


def test_empty_input(no_docs):
    chunks_df = tokenize_and_chunk(
        no_docs, resolve_vocabulary_path(PACKING_VOCABULARY), 64, 1
    )
    assert assign_chunks_to_sequences(chunks_df, 64).collect() == []


def test_rejects_chunk_longer_than_window(spark):
    chunks_df = create_literal_df(
        spark, [(1, 0, 65)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="1 to 64"):
        assign_chunks_to_sequences(chunks_df, 64)


def test_sample_corpus(spark, small_dir, token_ids):
    tokens_by_doc = {
        row.doc_id: token_ids(row.text)
        for row in tables.documents(spark, small_dir).collect()
    }
    chunks = packed_pieces(spark, small_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        tokens = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(tokens),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            pack_ids(tokens[chunk.start :][: chunk.length])
        )
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= sum(doc_offsets.values()) / 2048 + 2
