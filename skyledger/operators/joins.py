"""Lookups and joins on nullable keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import named
from skyledger.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024**2

# Each Bloom filter block is a row of 64-bit words. A key sets one bit in each word of its block.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 96
_KEYS_PER_BLOCK = 32


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a DataFrame of scalar columns and check whether it fits within the broadcast limit."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{16 * len(rows.columns)}L", *string_sizes])
    [(total_bytes,)] = rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()
    return total_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, can_broadcast: bool | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small. Pass ``can_broadcast`` to skip the size check.

    Larger DataFrames get a sort-merge join hint, so adaptive execution can split skewed keys.
    """
    if can_broadcast is None:
        can_broadcast = fits_broadcast(rows)
    return rows.hint("broadcast" if can_broadcast else "merge")


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: str, key: str, prefix: str
) -> DataFrame:
    """Left join ``dimension`` where ``key`` equals ``on``, adding ``prefix`` to its other columns.

    Unmatched rows get nulls, and duplicate dimension keys produce one row per match.
    """
    prefixed = dimension.toDF(*(prefix + name for name in dimension.columns))
    return rows.join(prefixed, F.expr(f"{on} = {prefix}{key}"), "left").drop(
        prefix + key
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns with null-safe equality."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible null-safe matches for ``keys`` and definite non-matches.

    ``rows`` is not shuffled: the keys are broadcast as a Bloom filter with two bytes per key and a
    false positive rate of about 0.1%. The filter size is capped at the broadcast limit, beyond
    which that rate increases. There are no false negatives.
    """
    required_blocks = math.ceil(keys.count() / _KEYS_PER_BLOCK)
    num_blocks = max(1, min(required_blocks, BROADCAST_LIMIT_BYTES // _BLOCK_BYTES))
    # Cast both sides to common types, since equal values of different types can hash differently.
    common_dtypes = rows.select(*keys.columns).unionByName(keys).dtypes
    cast_exprs = ", ".join(f"CAST({name} AS {dtype})" for name, dtype in common_dtypes)
    key_hash = f"xxhash64({cast_exprs}) AS _hash"
    block_index = f"pmod(xxhash64(_hash), {num_blocks})"
    bit_masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }
    bloom_filter = materialize(
        keys.selectExpr(key_hash)
        .repartition(F.expr(block_index))
        .groupBy(*named(_block=block_index))
        .agg(*named(**{word: f"bit_or({mask})" for word, mask in bit_masks.items()}))
    )
    conditions = [
        f"{block_index} = _block",
        *(f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()),
    ]
    hashed = rows.selectExpr("*", key_hash)
    might_match = F.expr(" AND ".join(conditions))
    # Use semi and anti joins: Spark would push the caller's semi or anti join below any other type.
    return (
        hashed.join(bloom_filter.hint("broadcast"), might_match, "semi").drop("_hash"),
        hashed.join(bloom_filter.hint("broadcast"), might_match, "anti").drop("_hash"),
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` by ``keys`` without shuffling it. Large key sets may give false positives."""
    if fits_broadcast(keys):
        return null_safe_join(rows, keys.hint("broadcast"), keys.columns, "semi")
    return split_by_keys(rows, keys)[0]


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exact null-safe matches for ``keys``, avoiding a shuffle if they can be broadcast."""
    can_broadcast = fits_broadcast(keys)
    candidates = rows if can_broadcast else split_by_keys(rows, keys)[0]
    return null_safe_join(
        candidates, broadcast_if_small(keys, can_broadcast), keys.columns, "semi"
    )


def sparse_left_join(
    rows: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join that avoids shuffling rows with no match in ``right``."""
    if fits_broadcast(right):
        return null_safe_join(rows, right.hint("broadcast"), key, "left")
    candidates, unmatched = split_by_keys(rows, right.select(*key))
    joined = null_safe_join(candidates, right.hint("merge"), key, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)
