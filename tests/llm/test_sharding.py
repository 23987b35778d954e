"""Tests that the permutation is bijective and shards are balanced, contiguous and deterministic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import tables
from skyledger.llm.queries import shard_assignments
from skyledger.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.samples import assert_columns_preserved, edge_case_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_000])
def test_permutation_is_a_bijection_with_an_inverse(size):
    permutation = Permutation(size, seed=3)
    positions = permutation.positions(range(size))
    assert sorted(positions) == list(range(size))
    assert permutation.row_numbers(positions).tolist() == list(range(size))


def test_permutation_shuffles_and_depends_on_the_seed():
    rows = np.arange(50_000)
    first, second = (Permutation(len(rows), seed).positions(rows) for seed in (0, 1))
    for a, b in [(rows, first), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.02


def test_permutation_of_a_huge_range_is_computed_pointwise():
    permutation = Permutation(10**15 + 7)
    rows = [0, 12_345, 10**15 + 6]
    assert permutation.row_numbers(permutation.positions(rows)).tolist() == rows
    for out_of_range in (-1, permutation.size):
        with pytest.raises(ValueError):
            permutation.positions(out_of_range)


def test_edge_case_assignments_match_permutation_regardless_of_partitioning(odd_docs):
    def count_assignments(rows):
        return Counter((row.doc_id, row.text, row.shard, row.slot) for row in rows)

    rows = sorted(
        assign_shards(odd_docs, 7, seed=5).collect(), key=lambda row: row.row_number
    )
    assert_columns_preserved(rows)
    assert [row.row_number for row in rows] == list(range(len(edge_case_rows())))
    ids = sorted(row[0] for row in edge_case_rows() if row[0] is not None)
    assert [row.doc_id for row in rows] == [None, None, *ids]
    expected = Permutation(len(rows), 5).positions(range(len(rows))).tolist()
    assert [(row.slot, row.shard) for row in rows] == [
        divmod(position, 7) for position in expected
    ]
    assert count_assignments(
        assign_shards(odd_docs.repartition(5), 7, seed=5).collect()
    ) == count_assignments(rows)


def test_shards_are_written_in_slot_order(odd_docs, tmp_path):
    write_shards(assign_shards(odd_docs, 3), str(tmp_path / "shards"))
    text_counts = Counter()
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        text_counts.update(row["text"] for row in rows)
    assert text_counts == Counter(row[1] for row in edge_case_rows())


def test_empty_input(no_docs):
    assert assign_shards(no_docs, 4).collect() == []


def test_sample_corpus(spark, small_dir):
    texts = dict(tables.documents(spark, small_dir).select("doc_id", "text").collect())
    rows = shard_assignments(spark, small_dir).collect()
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(texts)))
    for row in rows:
        encoded = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 16, zlib.crc32(encoded))
