"""Mergeable quantile sketches of non-negative values, stored as rows of ``bucket`` and ``n``.

Buckets are spaced logarithmically, as in DDSketch (Masson et al., 2019), so quantile estimates have
a relative error of at most 1%. Merging sums the counts, so a sketch is independent of input order
and partitioning. It has fewer than 2,000 rows for values up to a billion.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOG_STEP = math.log(1.02)
# Values below about 1e-6 fall into the lowest bucket, which represents zero.
_ZERO_BUCKET = -700


def build_sketches(df: DataFrame, key_cols: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch of ``value`` per key, skipping nulls."""
    bucket = F.greatest(F.floor(F.log(value) / _LOG_STEP + 0.5), F.lit(_ZERO_BUCKET))
    grouped = df.filter(value.isNotNull()).groupBy(*key_cols, bucket.alias("bucket"))
    return grouped.agg(F.count("*").alias("n"))


def merge(sketches_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge all sketches that share a key, such as those from several days or sources."""
    return sketches_df.groupBy(*key_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, key_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's value count ``n`` and one quantile column per named probability."""
    key_window = Window.partitionBy(*key_cols)
    cdf = F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window)
    bucket = F.col("bucket")
    value = F.when(bucket > _ZERO_BUCKET, F.exp(bucket * _LOG_STEP)).otherwise(0.0)
    estimates = [
        F.min(F.when(F.col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cdf_df = sketches_df.withColumn("reached", cdf)
    return cdf_df.groupBy(*key_cols).agg(F.sum("n").alias("n"), *estimates)
