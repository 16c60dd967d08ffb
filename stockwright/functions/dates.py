"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )


def calendar_features(date_col: str) -> list[Column]:
    """Return the seasonality features ``month`` (January = 1) and ``day_of_week`` (Monday = 0)."""
    return [F.month(date_col).alias("month"), F.weekday(date_col).alias("day_of_week")]


def parse_date_or_null(date_str: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for malformed or invalid dates."""
    return F.when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_str.try_cast("date"),
    )
