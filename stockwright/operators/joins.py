"""Join helpers for DataFrames whose size is only known at run time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from stockwright.operators.checkpoints import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.stockwright.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
BYTES_PER_VALUE = 16
BITS_PER_KEY, MAX_BITMAP_BITS = 16, 1 << 25


class SizedFrame(NamedTuple):
    """A materialized DataFrame with size statistics.

    ``join_side`` holds the rows to join, with a broadcast hint if they are small enough. ``rows`` is their count.
    """

    frame: DataFrame
    join_side: DataFrame
    rows: int
    is_small: bool
    first_column_range: list


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes, for data that grows with the input."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def materialize_with_size(frame: DataFrame, joined: str = "true") -> SizedFrame:
    """Materialize a DataFrame and, in the same pass, estimate the size of the rows matching the ``joined`` predicate."""
    row_size_sql = " + ".join(
        _estimated_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    materialized_df, (row_count, size_bytes, *bounds) = materialize_with_metrics(
        frame,
        F.expr(f"count_if({joined})"),
        F.expr(f"coalesce(sum(if({joined}, {row_size_sql}, 0)), 0)"),
        F.min(frame[0]),
        F.max(frame[0]),
    )
    join_df = materialized_df.filter(joined)
    is_small = size_bytes < broadcast_limit(frame.sparkSession)
    return SizedFrame(
        materialized_df,
        F.broadcast(join_df) if is_small else join_df,
        row_count,
        is_small,
        bounds,
    )


def lookup(frame: DataFrame) -> DataFrame:
    """Prepare a DataFrame to be the right side of a join against a large table.

    If it is small enough it is broadcast, and the large table is not shuffled. Otherwise both sides are
    reshuffled, which lets Spark split skewed partitions; it cannot do that when one side comes directly from an
    aggregation on the join key.
    """
    return materialize_with_size(frame).join_side


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key occurs in ``keys_df``.

    The key range is pushed down to the scan, so if ids increase over time, a recent batch skips old files.
    """
    return filter_by_sized_keys(
        df, materialize_with_size(keys_df.select(*key_cols).distinct()), key_cols
    )


def filter_by_sized_keys(
    df: DataFrame, keys: SizedFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`filter_by_keys`, for already sized ``keys``. Their first column must be ``key_cols[0]``."""
    in_range_df = df.filter(F.col(key_cols[0]).between(*keys.first_column_range))
    candidates_df = (
        in_range_df if keys.is_small else split_by_keys(in_range_df, keys, key_cols)[0]
    )
    return candidates_df.join(keys.join_side, list(key_cols), "left_semi").select(
        df.columns
    )


def split_by_keys(
    df: DataFrame, keys: SizedFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, using a bounded Bloom filter of a large key set."""
    max_words = broadcast_limit(df.sparkSession) // (2 * BYTES_PER_VALUE)
    num_bits = min(BITS_PER_KEY * keys.rows, MAX_BITMAP_BITS, 64 * max_words)
    # Equal values of different types have different hashes.
    if (
        num_bits <= 0
        or df.select(*key_cols).dtypes != keys.frame.select(*key_cols).dtypes
    ):
        return df, df.limit(0)
    bit_index = (
        f"pmod(xxhash64({', '.join(f'`{name}`' for name in key_cols)}), {num_bits})"
    )
    word_index = f"{bit_index} div 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap_df = F.broadcast(
        keys.join_side.groupBy(F.expr(word_index).alias("_word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    is_set = F.expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0")
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )


def filter_by_values(
    frame: DataFrame, column: str, values: Sequence | None
) -> DataFrame:
    """Filter ``column`` to a short list of ``values``, allowing predicate pushdown. ``None`` keeps all rows."""
    return frame if values is None else frame.filter(F.col(column).isin(list(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def _estimated_size_sql(column: str, data_type: DataType) -> str:
    """Build SQL to estimate a value's size: fixed bytes per field, plus the string length of variable-width types."""
    if isinstance(data_type, StructType) and data_type.fields:
        return " + ".join(
            _estimated_size_sql(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return f"{BYTES_PER_VALUE}L + coalesce(octet_length(string({column})), 0)"
    return f"{BYTES_PER_VALUE}L"
