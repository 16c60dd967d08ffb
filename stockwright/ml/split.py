"""Time-based train/test split."""

from __future__ import annotations

import datetime
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.ml.tasks import PredictionTask

TRAIN_FRACTION = Fraction(4, 5)


class TimeSplit(NamedTuple):
    """Split statistics. Rows dated on or before ``cutoff`` form the training set; later rows form the test set."""

    cutoff: datetime.date | None
    train_rows: int
    test_rows: int
    train_positives: int
    test_positives: int
    positive_weight: float


def split_summary(df: DataFrame, task: PredictionTask) -> DataFrame:
    """Return one row with the task name and the :class:`TimeSplit` fields, or no rows if the input is empty.

    The cutoff is the interpolated 0.8 quantile of the dates, rounded down so that no day is split. It is
    computed from daily row counts using integer arithmetic, so the unpartitioned windows hold only one row per day.
    """
    daily_counts = df.groupBy(F.col(task.date).alias("day")).agg(
        F.count("*").alias("size"), F.sum(task.label).alias("positives")
    )
    date_window = Window.orderBy("day")
    global_window = Window.partitionBy()
    scale = TRAIN_FRACTION.denominator
    # Offset of the quantile position from this day's last row, in fifths of a row.
    offset = TRAIN_FRACTION.numerator * (
        F.sum("size").over(global_window) - 1
    ) - scale * (F.sum("size").over(date_window) - 1)
    gap_days = F.coalesce(F.datediff(F.lead("day").over(date_window), "day"), F.lit(0))
    candidate = F.expr(
        f"if(overshoot < {scale}, date_add(day, int(gap * greatest(overshoot, 0) div {scale})), NULL)"
    )
    return (
        daily_counts.withColumns({"overshoot": offset, "gap": gap_days})
        .withColumn("cutoff", F.min(candidate).over(global_window))
        .groupBy(F.lit(task.name).alias("task"), "cutoff")
        .agg(
            F.expr("sum(if(day <= cutoff, size, 0)) AS train_rows"),
            F.expr("sum(if(day > cutoff, size, 0)) AS test_rows"),
            F.expr("sum(if(day <= cutoff, positives, 0)) AS train_positives"),
            F.expr("sum(if(day > cutoff, positives, 0)) AS test_positives"),
        )
        .withColumn(
            "positive_weight",
            F.expr(
                "greatest(train_rows - train_positives, 1) / greatest(train_positives, 1)"
            ),
        )
    )


def compute_time_split(df: DataFrame, task: PredictionTask) -> TimeSplit:
    """Collect :func:`split_summary` into a :class:`TimeSplit`."""
    summary = split_summary(df, task).select(*TimeSplit._fields).first()
    return TimeSplit(*summary) if summary else TimeSplit(None, 0, 0, 0, 0, 1.0)


def is_train(task: PredictionTask, cutoff: datetime.date | None) -> Column:
    """Return a predicate that matches rows in the training period."""
    return F.col(task.date) <= F.lit(cutoff).cast("date")
