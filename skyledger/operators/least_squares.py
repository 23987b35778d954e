"""Ordinary least squares for a small number of features, computed in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with an intercept and one slope per feature."""

    intercept: float
    slopes: dict[str, float]

    def estimate(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (F.col(feature) * slope for feature, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str]
) -> LinearFit | None:
    """Regress ``target`` on ``features``, all finite and non-null. Return None if ``df`` is empty.

    Spark aggregates to means and covariances, avoiding the catastrophic cancellation of raw sums of
    squares. If features are constant or collinear, one of the equally good fits is returned.
    """
    columns = [*features, target]
    means = ", ".join(f"avg({column})" for column in columns)
    # Use a canonical argument order so Spark computes each covariance only once.
    covariances = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in features for b in columns
    )
    [moments] = df.selectExpr(
        "count(*) AS rows",
        f"array({means}) AS means",
        f"array({covariances}) AS covariances",
    ).collect()
    if not moments.rows:
        return None

    cov_matrix = np.reshape(moments.covariances, (len(features), len(columns)))
    # Solve on correlations so that a small-scale feature is not treated as a constant.
    scale = np.sqrt(cov_matrix.diagonal())
    scale = np.where(scale > 0, scale, 1)
    correlations = cov_matrix[:, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlations, cov_matrix[:, -1] / scale, rcond=1e-12)[0] / scale
    )
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return LinearFit(
        float(intercept), dict(zip(features, slopes.tolist(), strict=True))
    )
