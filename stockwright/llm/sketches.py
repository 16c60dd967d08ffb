"""Mergeable quantile sketches with a relative error bound, based on DDSketch (Masson, Rim and Lee, VLDB 2019).

A sketch counts non-negative values in geometrically growing buckets. It is stored as ``bucket`` and ``n`` rows per
key, so merging is a sum: tasks partially aggregate before the shuffle, and the result is order-independent.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Build one sketch of ``value`` per key. Nulls are skipped, and zeros go in the null bucket."""
    bucket = F.when(value > 0, F.ceil(F.log(value) / math.log(BUCKET_GROWTH_FACTOR)))
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine subsets of the data."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's value count ``n`` and one column per named quantile, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    cumulative_df = sketches.withColumn(
        "share", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    quantile_cols = [
        F.min(F.when(F.col("share") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
