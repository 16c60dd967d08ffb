"""Top-N ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, ranked from 1 in ``list_rank``.

    Each task keeps only its local top rows, so at most ``n`` rows per task and group are shuffled.
    ``order`` should end in a unique key to break ties deterministically.
    """
    candidates_df = df if per else df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return candidates_df.select(rank.alias("list_rank"), "*").filter(
        F.col("list_rank") <= n
    )
