"""Running totals and row numbers that distribute large groups across tasks.

A plain window sorts each group in a single task. Here rows are range-partitioned into slices of similar size.
Windows run within a slice, and each slice adds an offset: its group's aggregate over the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stockwright.operators.partitions import compute_partition_count

SLICE = "_slice"
SLICES_PER_PARTITION = 4
KEYS_PER_SLICE = 16
MIN_ROWS_PER_TASK = 250
MAX_ROWS_PER_TASK = 250_000


class SlicedFrame(NamedTuple):
    """A DataFrame with a low-cardinality ``_slice`` column that is non-decreasing in each group's sort order.

    Slices are assigned round-robin to ``partitions`` tasks, or hash-partitioned if that is not set.
    """

    frame: DataFrame
    partitions: int | None = None


def slice_by_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    keys_like: DataFrame | None = None,
    rows: int | None = None,
) -> SlicedFrame:
    """Assign rows to similarly sized slices in ascending order of ``columns``, a few per shuffle partition.

    Slice boundaries are quantiles of a hash-based key sample. Computing them scans ``df`` once, or twice if the row
    count ``rows`` is not given. They only affect load balancing, so a cheaper DataFrame with the same key distribution
    can be passed as ``keys_like``. The boundaries are literals, so a row gets the same slice when a task is retried.
    """
    keys_df = (df if keys_like is None else keys_like).select(*columns)
    key = F.struct(*columns)
    spark = df.sparkSession
    rows = keys_df.count() if rows is None else rows
    num_partitions = compute_partition_count(
        spark, rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    num_partitions = min(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # The sample size scales with the partition count, not the row count.
    sample_interval = (
        rows // (num_partitions * SLICES_PER_PARTITION * KEYS_PER_SLICE) + 1
    )
    num_boundaries, boundaries_json = (
        keys_df.filter(F.pmod(F.xxhash64(key), F.lit(sample_interval)) == 0)
        .agg(F.sort_array(F.collect_set(key)).alias("picked"))
        .selectExpr(
            f"filter(picked, (key, place) -> (place + 1) % {KEYS_PER_SLICE} = 0) AS cuts"
        )
        .select(F.size("cuts"), F.to_json("cuts"))
        .first()
    )
    boundaries = F.from_json(F.lit(boundaries_json), ArrayType(keys_df.schema))
    slice_id = F.col(SLICE)
    # Binary search for the number of boundaries at or below the row's key, using one projection per bit.
    df = df.withColumn(SLICE, F.lit(0))
    for stride in [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]:
        reaches_boundary = F.get(boundaries, slice_id + (stride - 1)) <= key
        df = df.withColumn(
            SLICE, F.when(reaches_boundary, slice_id + stride).otherwise(slice_id)
        )
    return SlicedFrame(df, num_partitions)


def totals_before(
    rows: DataFrame | SlicedFrame,
    group: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry of ``amounts`` with its sum over the group's preceding rows, or 0 if there are none.

    ``order`` is ascending and must be unique within a group. Unsliced input is read several times, so it should be
    a plain scan or materialized.
    """
    sliced = (
        rows
        if isinstance(rows, SlicedFrame)
        else slice_by_quantiles(rows, [*group, *order])
    )
    return _aggregate_preceding_rows(
        sliced, group, order, amounts, F.sum, _null_safe_add
    ).frame.drop(SLICE)


def with_row_numbers(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    output_col: str,
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, or across the whole DataFrame if ``group`` is empty."""
    numbered_df = totals_before(df, group, order, {output_col: F.lit(1)})
    return numbered_df.withColumn(output_col, F.col(output_col) + first)


def with_floored_balance(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    opening_col: str,
    change_col: str,
) -> DataFrame:
    """Add ``balance_before`` and ``balance_after`` for a running balance that is floored at 0 after each row."""
    sliced = slice_by_quantiles(df, [*group, *order])
    with_running_sum = _aggregate_preceding_rows(
        sliced, group, order, {"_net": F.col(change_col)}, F.sum, _null_safe_add
    )
    with_running_min = _aggregate_preceding_rows(
        with_running_sum,
        group,
        order,
        {"_lowest": F.col("_net") + F.col(change_col)},
        F.min,
        F.least,
    )
    balance_before = floored_balance(
        F.col(opening_col), F.col("_net"), F.col("_lowest")
    )
    balances = {
        "balance_before": balance_before,
        "balance_after": F.greatest(balance_before + F.col(change_col), F.lit(0)),
    }
    return with_running_min.frame.withColumns(balances).drop(SLICE, "_net", "_lowest")


def floored_balance(
    opening_balance: Column, net_change: Column, min_net_change: Column
) -> Column:
    """Return the closed-form result of applying ``balance = max(0, balance + change)`` row by row.

    The adjustments from flooring sum to the largest deficit that the unfloored balance would have reached.
    """
    return net_change + F.greatest(opening_balance, -min_net_change)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _aggregate_preceding_rows(
    sliced: SlicedFrame,
    group: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> SlicedFrame:
    df, num_partitions = sliced
    slice_keys = [*group, SLICE]
    preceding_slices = (
        Window.partitionBy(*group)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*slice_keys)
        .agg(*[aggregate(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *[F.col(name).alias(f"_carried_{name}") for name in slice_keys],
            *[
                aggregate(F.col(name)).over(preceding_slices).alias(f"_carried_{name}")
                for name in amounts
            ],
            F.count("*").over(preceding_slices).alias("_earlier_slices"),
        )
        .filter("_earlier_slices > 0")
    )
    # Only one group can span each boundary, so there are fewer offset rows than slices and they are safe to broadcast.
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in slice_keys
    ]
    cumulative_df = (
        (df.repartitionById(num_partitions, SLICE) if num_partitions else df)
        .withColumns(
            {
                name: aggregate(amount).over(preceding_rows)
                for name, amount in amounts.items()
            }
        )
        .join(F.broadcast(offsets_df), join_condition, "left")
        .withColumns(
            {name: merge(F.col(name), F.col(f"_carried_{name}")) for name in amounts}
        )
        .drop(*offsets_df.columns)
    )
    return SlicedFrame(cumulative_df, num_partitions)
