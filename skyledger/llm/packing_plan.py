"""Histogram-based bin packing of chunks into sequences, following Krell et al. (2021).

Planning uses only a histogram of chunk sizes, so its cost does not grow with the corpus.
``histogram[s]`` counts the chunks of size ``s``, and its last index is the capacity of a sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The chunk count per size in one sequence, and the number of sequences with this layout."""

    pieces: dict[int, int]
    repeats: int


def plan_patterns(histogram: np.ndarray, max_depth: int) -> list[PackingPattern]:
    """Return packing patterns that cover every chunk exactly once.

    Least squares gives the repeat count of each exact combination of up to ``max_depth`` sizes. The
    counts are rounded and capped by the available chunks, and the remainder is packed greedily.
    """
    remaining = histogram.astype(np.int64)
    combinations = np.array(list(exact_combinations(len(remaining) - 1, max_depth)))
    selected, repeats = solve_repeat_counts(combinations, remaining)
    patterns = []
    for index in np.argsort(-repeats, kind="stable"):
        sizes = combinations[selected[index]].tolist()
        size_counts = {size: sizes.count(size) for size in sizes if size}
        patterns.append(
            _allocate_pattern(remaining, size_counts, round(repeats[index]))
        )
    while remaining.any():
        patterns.append(
            _allocate_pattern(
                remaining, _find_fullest_sequence(remaining), remaining.max()
            )
        )
    return [pattern for pattern in patterns if pattern.repeats]


def exact_combinations(
    total: int, depth: int, min_size: int = 0
) -> Iterator[tuple[int, ...]]:
    """Yield all sorted tuples of ``depth`` sizes that sum to ``total``. Size 0 means no chunk."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min_size, total // depth + 1):
        for rest in exact_combinations(total - first, depth - 1, first):
            yield first, *rest


def solve_repeat_counts(
    combinations: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the combinations to use and their repeat counts.

    Uses Lawson-Hanson non-negative least squares (NNLS). This active-set method selects no more
    combinations than there are sizes, so little is lost to rounding. The inverse Gram matrix is
    updated incrementally as combinations enter and leave the active set.
    """
    target = histogram[1:].astype(float)
    active, repeats = np.zeros(0, int), np.zeros(0)
    packing_matrix, gram_inv = np.zeros((0, len(target))), np.zeros((0, 0))
    prev_error = np.inf
    while True:
        residual = np.append(0, target - repeats @ packing_matrix)
        gains = sum(residual[sizes] for sizes in combinations.T)
        best_index = gains.argmax()
        if (
            gains[best_index] <= 1e-6 * target.max()
            or residual @ residual >= prev_error
        ):
            return active, repeats
        prev_error = residual @ residual
        new_row = np.bincount(combinations[best_index], minlength=len(histogram))[1:]
        coeffs = gram_inv @ (packing_matrix @ new_row)
        update_vector = np.append(coeffs, -1) / np.linalg.norm(
            new_row - coeffs @ packing_matrix
        )
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(update_vector, update_vector)
        active, repeats = np.append(active, best_index), np.append(repeats, 0)
        packing_matrix = np.vstack([packing_matrix, new_row])
        while ((unconstrained := gram_inv @ (packing_matrix @ target)) < 0).any():
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            drop_index = negative[step_sizes.argmin()]
            repeats += step_sizes.min() * (unconstrained - repeats)
            gram_inv -= np.outer(
                gram_inv[drop_index],
                gram_inv[drop_index] / gram_inv[drop_index, drop_index],
            )
            gram_inv = np.delete(np.delete(gram_inv, drop_index, 0), drop_index, 1)
            active, repeats, packing_matrix = (
                np.delete(array, drop_index, 0)
                for array in (active, repeats, packing_matrix)
            )
        repeats = unconstrained


def _find_fullest_sequence(remaining: np.ndarray) -> dict[int, int]:
    """Select the largest chunk and those that best fill its sequence, preferring larger chunks.

    Solves subset sum with bitsets: bit ``n`` of ``sums[i]`` is set if a subset of the first ``i``
    candidates sums to ``n``.
    """
    sizes = np.flatnonzero(remaining)[::-1].tolist()
    size_counts = {sizes[0]: 1}
    capacity = len(remaining) - 1 - sizes[0]
    candidates, sums = [], [1]
    for size in sizes:
        for _ in range(
            min(remaining[size] - size_counts.get(size, 0), capacity // size)
        ):
            candidates.append(size)
            sums.append((sums[-1] | sums[-1] << size) & (2 << capacity) - 1)
        if sums[-1] >> capacity:
            break
    target_sum = sums[-1].bit_length() - 1
    for size, prev_sums in zip(candidates[::-1], sums[-2::-1]):
        if not prev_sums >> target_sum & 1:
            size_counts[size] = size_counts.get(size, 0) + 1
            target_sum -= size
    return size_counts


def _allocate_pattern(
    remaining: np.ndarray, size_counts: dict[int, int], max_repeats: int
) -> PackingPattern:
    repeats = int(
        min(
            max_repeats,
            *(remaining[size] // count for size, count in size_counts.items()),
        )
    )
    for size, count in size_counts.items():
        remaining[size] -= count * repeats
    return PackingPattern(size_counts, repeats)
