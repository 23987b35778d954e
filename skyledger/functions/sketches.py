"""Sketch aggregates that use bounded memory regardless of group size."""

from skyledger.functions.expressions import all_not_null

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
HLL_PRECISION = 14

# Gives a rank error below 0.3 percent with 99 percent confidence.
KLL_SKETCH_SIZE = 1000


def distinct_sketch(*values: str) -> str:
    """Aggregate tuples of ``values`` into a HyperLogLog sketch, skipping any that contain a null.

    Values are hashed first because the sketch does not support doubles and ignores empty strings.
    """
    hash_expr = f"if({all_not_null(*values)}, xxhash64({', '.join(values)}), NULL)"
    return f"hll_sketch_agg({hash_expr}, {HLL_PRECISION})"


def quantile_sketch(value: str) -> str:
    """Aggregate doubles into a KLL sketch, mapping NaN to infinity so it is not ignored."""
    return (
        f"kll_sketch_agg_double(nanvl({value}, double('Infinity')), {KLL_SKETCH_SIZE})"
    )


def approx_percentiles(value: str, *quantiles: float) -> list[str]:
    """Build percentile aggregates that share one sketch, each with a rank error of at most n/10000.

    The sketch cannot order NaN, so NaN is mapped to infinity and restored when the requested rank
    falls among the NaN values.
    """
    estimates = f"""percentile_approx(
        nanvl({value}, double('Infinity')), array({", ".join(f"{q}D" for q in quantiles)}))"""
    non_nan_count = f"count({value}) - count_if(isnan({value}))"
    return [
        f"if({non_nan_count} < {quantile}BD * count({value}), double('NaN'), {estimates}[{index}])"
        for index, quantile in enumerate(quantiles)
    ]
