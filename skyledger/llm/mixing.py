"""Resample a corpus to target domain weights when documents have soft domain assignments.

A document with ``t`` tokens, sampled at rate ``r``, is expected to contribute ``r * t * p`` tokens
to a domain for which it has posterior ``p``. A single rate per domain can't account for that, so
the rates are fitted by least squares to match all expected totals to their targets jointly.

The input is a DataFrame of classified documents: ``doc_id``, a ``posteriors`` array in the order
of ``domains``, and a token count column.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.errors import ConvergenceError
from skyledger.operators.frames import unique_column_name
from skyledger.operators.joins import broadcast_if_small, fits_broadcast
from skyledger.sources.scratch import IterationCheckpointer, materialize

# Posteriors are quantized to steps of 1 / _RESOLUTION. Documents in the same bucket share a rate.
_RESOLUTION = 100
_STEPS_PER_PASS = 8
_NEGLIGIBLE_SHARE = 0.01


def compute_domain_totals(
    classified_df: DataFrame, domains: Sequence[str], tokens: str = "n_terms"
) -> dict[str, float]:
    """Return the expected token count per domain. ``tokens`` may be any SQL expression."""
    sum_exprs = [
        f"coalesce(sum(({tokens}) * posteriors[{i}]), 0D)" for i in range(len(domains))
    ]
    return dict(zip(domains, classified_df.selectExpr(*sum_exprs).first()))


def compute_tempered_targets(
    totals: Mapping[str, float], fraction: float = 1.0, temperature: float = 2.0
) -> dict[str, float]:
    """Return token targets that sum to ``fraction`` of the totals, upweighting small domains.

    A temperature of 1 preserves the proportions, and higher values move towards uniform weights.
    """
    weights = {domain: total ** (1 / temperature) for domain, total in totals.items()}
    scale = fraction * sum(totals.values()) / (sum(weights.values()) or 1)
    return {domain: weight * scale for domain, weight in weights.items()}


def compute_max_feasible_targets(
    totals: Mapping[str, float], max_rate: float, temperature: float = 2.0
) -> dict[str, float]:
    """Return the largest tempered targets achievable with sampling rates up to ``max_rate``.

    The first domain to be exhausted limits their sum. Domains that together hold at most 1% of the
    tokens are capped individually instead, so one spurious label can't shrink the mix to near zero.
    """
    weights = compute_tempered_targets(totals, temperature=temperature)
    max_scales = {
        name: max_rate * totals[name] / weight
        for name, weight in weights.items()
        if weight
    }
    scale = exhausted_tokens = 0.0
    for name in sorted(max_scales, key=max_scales.get):
        scale, exhausted_tokens = max_scales[name], exhausted_tokens + totals[name]
        if exhausted_tokens > _NEGLIGIBLE_SHARE * sum(totals.values()):
            break
    return {
        name: min(scale * weight, max_rate * totals[name])
        for name, weight in weights.items()
    }


def fit_sampling_rates(
    classified_df: DataFrame,
    domains: Sequence[str],
    targets: Mapping[str, float],
    tokens: str = "n_terms",
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 1000,
) -> DataFrame:
    """Add a ``rate`` column, from 0 to ``max_rate``, so expected token counts match ``targets``.

    Domains missing from ``targets`` default to 0. Infeasible targets are approximated as closely
    as possible. Documents without tokens or posteriors get rate 0.

    Documents are pre-aggregated into buckets of nearly equal posteriors, so the iterations don't
    scan the corpus. ``classified_df`` is read twice and should be materialized.
    """
    if unknown_domains := set(targets) - set(domains):
        raise ValueError(f"Targets for unknown domains: {sorted(unknown_domains)}")
    n_tokens = F.expr(tokens)
    posteriors = F.col("posteriors")
    quantized = F.transform(
        posteriors, lambda posterior: F.rint(posterior * _RESOLUTION)
    )
    bucket_key = F.when((n_tokens > 0) & posteriors.isNotNull(), F.xxhash64(quantized))
    means = [
        F.sum(n_tokens * posteriors[i]) / F.sum(n_tokens) for i in range(len(domains))
    ]
    buckets_df = materialize(
        classified_df.filter(bucket_key.isNotNull())
        .groupBy(bucket_key.alias("cell"))
        .agg(F.sum(n_tokens).alias("tokens"), F.array(*means).alias("posteriors"))
    )
    target_totals = np.array([targets.get(domain, 0.0) for domain in domains])
    rates_df = _run_projected_gradient_descent(
        buckets_df, domains, target_totals, max_rate, tolerance, max_steps
    ).select("cell", "rate")
    fitted_col = unique_column_name(classified_df, "fitted")
    lookup_df = broadcast_if_small(
        rates_df.select(F.struct("*").alias(fitted_col)), fits_broadcast(rates_df)
    )
    return (
        classified_df.join(lookup_df, bucket_key == F.col(fitted_col)["cell"], "left")
        .withColumn("rate", F.coalesce(F.col(fitted_col)["rate"], F.lit(0.0)))
        .drop(fitted_col)
    )


def sample_copy_counts(rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by stochastic rounding, so that its expected value equals ``rate``.

    The random value is a hash of the seed and ``doc_id``, so reruns and task retries give the same
    result. Rows with the same id, including null, get the same random value.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
    return rates_df.withColumn("copies", F.floor(F.col("rate") + uniform).cast("int"))


def resample(df: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row ``copies`` times."""
    copy_col = unique_column_name(df, "copy")
    return df.withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))).drop(
        copy_col
    )


def _run_projected_gradient_descent(
    buckets_df: DataFrame,
    domains: Sequence[str],
    target_totals: np.ndarray,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Run projected gradient descent with Nesterov momentum, starting from uniform rates.

    The loss sums each domain's squared error divided by its available tokens. With buckets weighted
    by token count, this makes 1 a safe step size. Rates stay in the DataFrame; each step runs one
    aggregation that returns a total per domain. Iteration stops when the root mean square of an
    update falls to ``tolerance`` times the initial rate.
    """
    available_tokens = np.array(
        list(compute_domain_totals(buckets_df, domains, "tokens").values())
    )
    initial_rate = float(
        min(max_rate, target_totals.sum() / (available_tokens.sum() or 1))
    )
    buckets_df = buckets_df.withColumns(
        {"rate": F.lit(initial_rate), "ahead": F.lit(initial_rate)}
    )
    totals = lookahead_totals = initial_rate * available_tokens
    sum_exprs = [f"sum(rate * tokens * posteriors[{i}])" for i in range(len(domains))]
    checkpointer = IterationCheckpointer()
    for step in range(max_steps):
        residuals = (
            (target_totals - lookahead_totals) / np.maximum(available_tokens, 1e-9)
        ).tolist()
        update_expr = " + ".join(
            f"posteriors[{i}] * {residual!r}D" for i, residual in enumerate(residuals)
        )
        momentum = step / (step + 3)
        buckets_df = buckets_df.selectExpr(
            "*",
            f"least(greatest(ahead + {update_expr}, 0D), {max_rate!r}D) AS projected",
        ).selectExpr(
            "cell",
            "tokens",
            "posteriors",
            "pow(projected - ahead, 2) AS moved",
            f"projected + {momentum!r}D * (projected - rate) AS ahead",
            "projected AS rate",
        )
        mean_sq_update, *new_totals = buckets_df.selectExpr(
            "sum(tokens * moved) / sum(tokens)", *sum_exprs
        ).first()
        if mean_sq_update is None or mean_sq_update <= (tolerance * initial_rate) ** 2:
            return buckets_df
        totals, lookahead_totals = np.array(new_totals), new_totals + momentum * (
            new_totals - totals
        )
        if step % _STEPS_PER_PASS == _STEPS_PER_PASS - 1:
            buckets_df = checkpointer.store(buckets_df)
    raise ConvergenceError(f"The mixing rates are still moving after {max_steps} steps")
