"""Deterministically shuffle rows into shards of equal row counts.

Rows are numbered, and a keyed permutation maps each number to a position in the shuffled corpus.
Positions are assigned to shards round-robin. The permutation is computed rather than stored, so a
data loader can map a row to its slot, or a slot to its row, without an index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.numbering import add_row_index

_FEISTEL_ROUNDS = 6
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``.

    A Feistel network permutes all integers of a given even bit width. It is reapplied to results
    of ``size`` or more (cycle walking), which takes at most four iterations on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: ArrayLike) -> np.ndarray:
        """Map row numbers to shuffled positions. A position is ``slot * num_shards + shard``."""
        return self._walk(row_numbers, range(_FEISTEL_ROUNDS))

    def row_numbers(self, positions: ArrayLike) -> np.ndarray:
        """Map shuffled positions back to their original row numbers."""
        return self._walk(positions, range(_FEISTEL_ROUNDS)[::-1])

    def _walk(self, indices: ArrayLike, rounds: range) -> np.ndarray:
        values = np.array(indices, dtype=np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must be at least 0 and less than {self.size}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], rounds)
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_index in rounds:
            round_key = (
                (self.seed * _FEISTEL_ROUNDS + round_index + 1) * _INCREMENT % 2**64
            )
            left, right = right, left ^ (_mix_bits(right + np.uint64(round_key)) & mask)
        return right << half_bits | left


def assign_shards(
    docs_df: DataFrame,
    num_shards: int,
    seed: int = 0,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard row counts differ by at most one.

    Rows are numbered by ``order_by``, which defaults to ``doc_id`` (nulls first) and a hash of the
    text. Slots are contiguous from 0. Rows that tie on ``order_by`` each get their own slot, but
    may swap slots between runs. With fewer rows than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    indexed_df = add_row_index(
        docs_df, order_by or ["doc_id", F.xxhash64("text")], "row_number"
    )
    permutation = Permutation(indexed_df.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    return indexed_df.withColumn("shard", permute("row_number")).withColumns(
        {
            "shard": F.expr(f"int(shard % {num_shards})"),
            "slot": F.expr(f"shard div {num_shards}"),
        }
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. File names sort in slot order.

    Large shards are split across tasks, each of which writes a range of slots.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(_FIRST_MIX)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MIX)
    return values ^ values >> 31
