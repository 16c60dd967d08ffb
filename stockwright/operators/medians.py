"""Distributed exact medians for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.operators.checkpoints import materialize, materialize_with_count
from stockwright.operators.running import (
    SLICE,
    SlicedFrame,
    slice_by_quantiles,
    totals_before,
)

# 32-bit integers fit in 2^16 buckets of this width, so they can be sliced without sampling the data.
INTEGER_BUCKET_WIDTH = 1 << 16
# Doubles fall into fewer than 150,000 log-scale buckets, each about 1% wide. NaN sorts last, as it does in Spark.
DOUBLE_BUCKET_EXPR = (
    "floor(nanvl(signum(value) * log1p(abs(value)) * 100, double('inf')))"
)


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each ``value`` (cast to double, including null) per numeric ``column_name``."""
    # Group by column index to avoid hashing and comparing the column name for every value.
    stack_args = [
        arg
        for index, name in enumerate(columns)
        for arg in (F.lit(index), F.col(name).cast("double"))
    ]
    unpivoted_df = df.select(
        *by, F.stack(F.lit(len(columns)), *stack_args).alias("_place", "value")
    )
    name_col = F.lit(list(columns))[F.col("_place")].alias("column_name")
    return (
        unpivoted_df.groupBy(*by, "_place", "value")
        .count()
        .select(*by, name_col, "value", "count")
    )


def exact_medians(counts_df: DataFrame, slices: Column | None = None) -> DataFrame:
    """Compute each column's exact ``median`` from the output of :func:`value_counts`.

    Nulls are ignored, all-null columns are omitted, and the two middle values are averaged for an even count.

    Spark's ``median`` collects all distinct values in one task. This instead uses a running total over
    ``counts_df``, which should be materialized. ``slices`` is an optional expression that buckets the values.
    Without it, only the values near the median are sliced by quantile and sorted.
    """
    counts_df = counts_df.filter("value IS NOT NULL")
    if slices is None:
        candidates_df, row_count = materialize_with_count(
            _filter_median_buckets(counts_df, F.expr(DOUBLE_BUCKET_EXPR))
        )
        sliced = slice_by_quantiles(
            candidates_df, ["column_name", "value"], rows=row_count
        )
    else:
        sliced = SlicedFrame(
            _filter_median_buckets(counts_df, slices).withColumn(SLICE, slices)
        )
    return (
        totals_before(sliced, ["column_name"], ["value"], {"below": F.col("count")})
        .filter("size - 2 * in_lower_bands BETWEEN 2 * below AND 2 * (below + count)")
        .groupBy("column_name")
        .agg(F.avg("value").alias("median"))
    )


def integer_medians(df: DataFrame, columns: Sequence[str]) -> Column:
    """Compute the exact medians of integer columns in a single scan, as a map keyed by column name."""
    counts_df = materialize(value_counts(df, columns))
    medians_df = exact_medians(
        counts_df, slices=F.floor(F.col("value") / INTEGER_BUCKET_WIDTH)
    )
    return medians_df.agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "median")))
    ).scalar()


def _filter_median_buckets(counts_df: DataFrame, bucket: Column) -> DataFrame:
    """Filter the counts to the buckets containing each column's middle values.

    Adds the column's total count as ``size`` and the count below those buckets as ``in_lower_bands``.
    """
    bucketed_df = counts_df.withColumn("band", bucket)
    column_window = Window.partitionBy("column_name")
    median_buckets_df = (
        bucketed_df.groupBy("column_name", "band")
        .agg(F.sum("count").alias("inside"))
        .withColumn("size", F.sum("inside").over(column_window))
        .withColumn(
            "lower",
            F.sum("inside").over(column_window.orderBy("band")) - F.col("inside"),
        )
        .filter("size BETWEEN 2 * lower AND 2 * (lower + inside)")
        .select(
            "column_name",
            "band",
            "size",
            F.min("lower").over(column_window).alias("in_lower_bands"),
        )
    )
    # At most two rows per column, so always small enough to broadcast.
    return bucketed_df.join(F.broadcast(median_buckets_df), ["column_name", "band"])
