"""Choose partition counts by row count, for workloads where size in bytes is a poor guide."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def compute_partition_count(
    spark: SparkSession, row_count: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a partition count that keeps all cores busy, within the given bounds on rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_per_task)
    )
    return max(1, parallelism, math.ceil(row_count / max_per_task))


def repartition_evenly(
    df: DataFrame,
    key_cols: Sequence[str],
    row_count: int,
    min_per_task: int,
    max_per_task: int,
) -> DataFrame:
    """Hash-partition a DataFrame by ``key_cols`` into :func:`compute_partition_count` partitions."""
    return df.repartition(
        compute_partition_count(df.sparkSession, row_count, min_per_task, max_per_task),
        *key_cols,
    )
