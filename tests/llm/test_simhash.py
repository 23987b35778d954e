"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from skyledger.llm import hamming, tables
from skyledger.llm.queries import near_duplicate_groups
from skyledger.llm.simhash import drop_near_duplicates, group_near_duplicates
from skyledger.operators.frames import create_literal_df
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def all_pairs_groups(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def clustered_fingerprints():
    """Generate isolated fingerprints, a dense cluster, and random walks of 1 to 4 bits per step."""
    rng = random.Random(1)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0, 1, 2**64 - 1, 2**63] + [rng.getrandbits(64) for _ in range(200)]
    values += [flip_bits(values[10], rng.randint(1, 4)) for _ in range(400)]
    for value in values[20:60]:
        for _ in range(6):
            values.append(value := flip_bits(value, rng.randint(1, 4)))
    return dict(enumerate(dict.fromkeys(values)))


def fingerprints_frame(spark, fingerprints):
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    rows = list(zip(fingerprints, signed))
    return create_literal_df(spark, rows, "node long, fingerprint long").coalesce(2)


@pytest.mark.parametrize(
    ("distance", "max_bucket", "parts"),
    [
        (2, 1000, None),
        (2, 1000, 2),
        (2, 2, None),
        (3, 16, None),
        (1, 0, None),
        (0, 4, None),
    ],
)
def test_hamming_search_components_match_all_pairs(spark, distance, max_bucket, parts):
    fingerprints = clustered_fingerprints()
    edges = hamming.find_near_duplicate_edges(
        fingerprints_frame(spark, fingerprints), distance, max_bucket, parts
    ).collect()
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance for a, b in edges
    )
    assert reference_components(fingerprints, edges) == all_pairs_groups(
        fingerprints, distance
    )


def test_allocated_thresholds_minimise_cost_of_exact_search():
    costs = np.pad(
        np.random.default_rng(0).random((3, 3, 200)), ((0, 0), (1, 0), (0, 0))
    ).cumsum(1)
    candidates = [
        candidate
        for candidate in itertools.product(range(-1, 3), repeat=3)
        if sum(candidate) == 0
    ]
    allocations = hamming.allocate_thresholds(list(costs)).T.tolist()
    for i, actual in enumerate(allocations):
        expected = min(
            candidates,
            key=lambda candidate: sum(
                costs[p, t + 1, i] for p, t in enumerate(candidate)
            ),
        )
        assert tuple(actual) == expected


def test_correlated_bits_share_a_partition_skipped_for_frequent_values(spark):
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    rng = random.Random(2)
    fingerprints = {
        i: rng.getrandbits(63) & ~correlated_mask | correlated_mask * (i % 2)
        for i in range(2000)
    }
    partitions = hamming.plan_partitions(
        fingerprints_frame(spark, fingerprints), len(fingerprints), 3, 2
    )
    assert partitions[0].mask == correlated_mask
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    costs = [
        partition.costs(np.array(list(fingerprints.values())), len(fingerprints))
        for partition in partitions
    ]
    assert (hamming.allocate_thresholds(costs)[0] == -1).all()


def test_groups_near_duplicates_of_long_text(spark):
    original = generate_text(0, words=3000)
    texts = {i: original + f" tail{i}" * (i % 5) for i in range(40)} | {
        40: generate_text(1)
    }
    expected = all_pairs_groups(
        {doc_id: reference_simhash(text) for doc_id, text in texts.items()}, 2
    )
    rows = group_near_duplicates(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert len({row.fingerprint for row in rows}) > len(set(expected.values()))


def test_groups_and_deduplicates_edge_case_documents(odd_docs):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in edge_case_rows()
    ]
    min_doc_ids = {
        value: min(
            (i for i, other in fingerprints if other == value and i is not None),
            default=None,
        )
        for _, value in fingerprints
    }
    groups = group_near_duplicates(odd_docs).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == Counter(
        (doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints
    )

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_columns_preserved(rows := deduplicated_df.collect())
    assert Counter(row.doc_id for row in rows) == Counter(min_doc_ids.values())


def test_empty_input(no_docs):
    assert group_near_duplicates(no_docs).collect() == []


def test_sample_corpus(spark, small_dir):
    docs = tables.documents(spark, small_dir).collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    groups = all_pairs_groups(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(near_duplicate_groups(spark, small_dir).collect()) == sorted(expected)
