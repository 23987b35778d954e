"""Exact Hamming distance search over 64-bit fingerprints.

Based on the generalised pigeonhole principle (Qin et al., 2018). Split the bits into ``m``
partitions and assign thresholds of at least -1 that sum to ``distance - m + 1``. Any two
fingerprints within ``distance`` are then within the threshold on some partition. Every such
allocation is exact, so each fingerprint uses the one with the lowest expected cost: it skips
partitions where its value is common and searches a larger radius where it is rare.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

BITS = 64
MAX_DISTANCE = 4

# Candidate counts are estimated from histograms over slices of at most this many bits.
_SLICE_BITS = 11


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, split into slices.

    ``rings[s][d, v]`` is the fraction of fingerprints whose slice ``s`` is at Hamming distance
    ``d`` from ``v``.
    """

    slices: list[list[int]]
    rings: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return [bit for bits in self.slices for bit in bits]

    @property
    def mask(self) -> np.int64:
        return _build_bitmasks([self.bits])[0]

    def costs(self, fingerprints: np.ndarray, num_items: int) -> np.ndarray:
        """Return probes plus expected candidates for each threshold (from -1) and fingerprint."""
        num_levels = len(self.rings[0])
        fractions = np.eye(num_levels, 1).repeat(len(fingerprints), axis=1)
        for bits, rings in zip(self.slices, self.rings):
            ring = rings[:, _extract_bits(fingerprints, bits)]
            fractions = np.array(
                [
                    (fractions[: d + 1] * ring[d::-1]).sum(axis=0)
                    for d in range(num_levels)
                ]
            )
        probe_counts = np.array(
            [[math.comb(len(self.bits), d)] for d in range(num_levels)]
        )
        return np.pad(
            np.cumsum(probe_counts + num_items * fractions, axis=0), ((1, 0), (0, 0))
        )


def find_near_duplicate_edges(
    items: DataFrame,
    max_distance: int,
    max_bucket_size: int = 64,
    partition_count: int | None = None,
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as the near-duplicate graph.

    ``items`` is a materialized table with one ``node`` per distinct ``fingerprint``. Every edge is
    a verified pair. Hot buckets, with more than ``max_bucket_size`` fingerprints, are never
    compared pairwise: fingerprints that probe one are linked by midpoint, which is also exact.
    ``partition_count`` does not affect the result either. By default, each partition has about
    log2(items) bits.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE}")
    num_items = items.count()
    target_count = partition_count or max(2, round(BITS / math.log2(num_items + 2)))
    partitions = plan_partitions(
        items, num_items, min(target_count, max_distance + 1), max_distance
    )

    @F.arrow_udf("array<long>")
    def get_probes(fingerprints: pa.Array) -> pa.Array:
        return _get_probe_buckets(fingerprints.to_numpy(), partitions, num_items)

    bucket_keys = [
        F.col("fingerprint").bitwiseAND(int(partition.mask)) for partition in partitions
    ]
    index_df = items.select(
        F.explode(F.array(*bucket_keys)).alias("bucket"),
        F.struct("fingerprint", "node").alias("other"),
    )
    bucket_sizes_df = index_df.groupBy("bucket").count()
    hot_buckets_df = materialize(
        bucket_sizes_df.filter(F.col("count") > max_bucket_size).select("bucket")
    )
    entries_df = index_df.join(hot_buckets_df, "bucket", "anti").unionByName(
        hot_buckets_df, allowMissingColumns=True
    )
    matches_df = materialize(
        items.withColumn("bucket", get_probes.asNondeterministic()("fingerprint"))
        .withColumn("bucket", F.explode("bucket"))
        .join(entries_df, "bucket")
        .filter(f"other IS NULL OR {_is_within_distance(max_distance)}")
        .drop("bucket")
    )
    # Each near-duplicate pair is probed from both sides, so it is missed only if both hit a hot bucket.
    hot_items_df = (
        matches_df.filter("other IS NULL").select("fingerprint", "node").distinct()
    )
    pairs_df = matches_df.filter("other IS NOT NULL").unionByName(
        _link_by_midpoint(hot_items_df, max_distance)
    )
    return pairs_df.selectExpr("node AS src", "other.node AS dst")


def plan_partitions(
    items: DataFrame, num_items: int, partition_count: int, max_distance: int
) -> list[BitPartition]:
    """Build ``partition_count`` bit partitions, with statistics computed over all fingerprints."""
    cooccurrence = _aggregate_counts(items, _count_bit_pairs, BITS * BITS).reshape(
        BITS, BITS
    ) / max(1, num_items)
    partition_slices = [
        [
            part.tolist()
            for part in np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))
        ]
        for bits in group_correlated_bits(cooccurrence, partition_count)
    ]
    slices = [bits for group in partition_slices for bits in group]

    def build_histograms(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_extract_bits(values, s), minlength=2**_SLICE_BITS)
                for s in slices
            ]
        )

    counts = _aggregate_counts(
        items, build_histograms, len(slices) << _SLICE_BITS
    ).reshape(len(slices), -1)
    fractions = iter(counts / max(1, num_items))
    return [
        BitPartition(
            group,
            [
                _compute_distance_shares(next(fractions), len(bits), max_distance)
                for bits in group
            ],
        )
        for group in partition_slices
    ]


def group_correlated_bits(cooccurrence: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into ``num_groups`` groups based on their pairwise co-occurrence rates.

    Each group is built greedily from the bits most correlated with it. This confines skew to a few
    partitions, which the affected fingerprints can then skip.
    """
    mean = np.diag(cooccurrence)
    stddev = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    abs_corr = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(stddev, stddev)
    unassigned, groups = list(range(BITS)), []
    for remaining_groups in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost exact thresholds per partition and fingerprint by dynamic programming.

    ``costs[p][t + 1, f]`` is the cost of threshold ``t``, from -1 up to the distance. The shifted
    thresholds ``t + 1`` must sum to the distance plus one.
    """
    num_levels, num_fingerprints = costs[0].shape
    min_costs = np.pad(
        np.zeros((1, num_fingerprints)),
        ((0, num_levels - 1), (0, 0)),
        constant_values=np.inf,
    )
    choices = []
    for cost in costs:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining_budget = np.full(num_fingerprints, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining_budget, np.arange(num_fingerprints)])
        remaining_budget -= allocations[-1]
    return np.array(allocations[::-1]) - 1


def _get_probe_buckets(
    values: np.ndarray, partitions: list[BitPartition], num_items: int
) -> pa.Array:
    thresholds = allocate_thresholds(
        [part.costs(values, num_items) for part in partitions]
    )
    row_indices, buckets = [], []
    for partition, partition_thresholds in zip(partitions, thresholds):
        for threshold in range(partition_thresholds.max(initial=0) + 1):
            rows = np.flatnonzero(partition_thresholds == threshold)
            flip_masks = _build_flip_masks(partition.bits, range(threshold + 1))
            row_indices.append(rows.repeat(len(flip_masks)))
            buckets.append(((values[rows, None] & partition.mask) ^ flip_masks).ravel())
    row_indices = np.concatenate(row_indices)
    order = row_indices.argsort(kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(len(values) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.concatenate(buckets)[order]
    )


def _link_by_midpoint(items: DataFrame, max_distance: int) -> DataFrame:
    """Link dense clusters in linear time through the midpoints that near-duplicates share.

    The fingerprint closest to a pair's midpoint is within range of both, so edges to it suffice.
    Each midpoint groups only the fingerprints within half the distance: at most 65 for distance 2.
    """
    flip_masks = _build_flip_masks(range(BITS), range(math.ceil(max_distance / 2) + 1))
    midpoint_window = Window.partitionBy(F.expr("fingerprint ^ flip"))
    closest = F.expr(
        "min_by(struct(fingerprint, node), struct(bit_count(flip), fingerprint))"
    )
    return (
        items.withColumn("flip", F.explode(F.lit(flip_masks)))
        .select("fingerprint", "node", closest.over(midpoint_window).alias("other"))
        .filter(_is_within_distance(max_distance))
    )


def _is_within_distance(max_distance: int) -> str:
    return f"bit_count(fingerprint ^ other.fingerprint) BETWEEN 1 AND {max_distance}"


def _aggregate_counts(
    items: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``size`` counters over all fingerprints, pre-aggregating within each Spark partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy()).ravel()
        yield pa.record_batch({"cell": np.arange(size), "n": counts})

    partial_counts_df = items.select("fingerprint").mapInArrow(
        aggregate_partition, "cell long, n long"
    )
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), size)


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _compute_distance_shares(
    fractions: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(2**width)[:, None]
    distances = range(max_distance + 1)
    return np.array(
        [
            fractions[values ^ _build_flip_masks(range(width), [d])].sum(axis=1)
            for d in distances
        ]
    )


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _build_flip_masks(bits: Sequence[int], distances: Iterable[int]) -> np.ndarray:
    return _build_bitmasks(
        subset for d in distances for subset in itertools.combinations(bits, d)
    )


def _build_bitmasks(bit_sets: Iterable[Iterable[int]]) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
