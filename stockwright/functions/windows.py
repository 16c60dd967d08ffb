"""Trailing window statistics that exclude the current row."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def trailing_mean(column: str, window_spec: WindowSpec, num_rows: int) -> Column:
    """Return the mean over the previous ``num_rows`` rows, or null with fewer than two non-null values."""
    trailing_window = window_spec.rowsBetween(-num_rows, -1)
    non_null_count = F.count(column).over(trailing_window)
    return F.when(non_null_count >= 2, F.avg(column).over(trailing_window))


def trailing_stddev(column: str, window_spec: WindowSpec, num_rows: int) -> Column:
    """Return the sample stddev over the previous ``num_rows`` rows, or null with fewer than two non-null values."""
    return F.stddev_samp(column).over(window_spec.rowsBetween(-num_rows, -1))
