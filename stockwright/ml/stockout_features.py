"""Features for the stockout model: daily stock per part, with historical demand and receipts.

Windows are row-based, not calendar-based. A part has at most one row per day, so window partitions stay small.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.analytics.inventory import (
    part_date_window,
    latest_stock_date,
    deduplicate_inventory,
)
from stockwright.functions.dates import calendar_features
from stockwright.functions.windows import trailing_stddev, trailing_mean
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import filter_by_values
from stockwright.operators.medians import integer_medians
from stockwright.operators.ranking import top_n_rows

LABEL = "stockout_risk_within_14d"
HORIZON_ROWS = 14
DEMAND_ROWS = 7
RECEIPT_ROWS = 14
ROWS_BACK = max(DEMAND_ROWS, RECEIPT_ROWS)
FLOWS = ["consumed_quantity", "received_quantity"]


def label_stock_days(inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Return one row per part and day, labelled 1 if any of the next 14 rows closes at or below safety stock."""
    return _with_label(deduplicate_inventory(inventory, "closing_stock"), parts)


def label_coverage(inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Count, per day, the labels with fewer than 14 future rows, and those among them that are 0 but may become 1.

    These right-censored rows cluster at the end of the dataset (the test period) and bias its positive rate downward.
    """
    has_short_horizon = (
        F.lead("stock_date", HORIZON_ROWS).over(part_date_window()).isNull()
    )
    return (
        label_stock_days(inventory, parts)
        .withColumn("is_short", has_short_horizon)
        .groupBy("stock_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(LABEL).alias("positives"),
            F.count_if("is_short").alias("short_horizon_rows"),
            F.count_if(F.col("is_short") & (F.col(LABEL) == 0)).alias("unsettled_rows"),
        )
    )


def training_features(
    inventory: DataFrame,
    parts: DataFrame,
    fill_until: datetime.date | None = None,
    after: datetime.date | None = None,
) -> DataFrame:
    """Build one labelled row per part and day, with demand and receipt statistics over the preceding rows.

    Means of fewer than two values are imputed with the median of the full dataset, or of dates up to
    ``fill_until`` to avoid leakage from the test period. If ``after`` is set, only later dates are returned.
    """
    daily_df = deduplicate_inventory(inventory, "closing_stock", *FLOWS)
    imputation_df = (
        daily_df
        if fill_until is None
        else daily_df.filter(F.col("stock_date") <= fill_until)
    )
    if after is not None:
        is_needed = F.coalesce(
            F.lead("stock_date", ROWS_BACK).over(part_date_window()) > after,
            F.lit(True),
        )
        daily_df = daily_df.withColumn("is_needed", is_needed).filter("is_needed")
    features_df = _inputs(
        _with_label(_with_recent_flows(daily_df), parts), imputation_df, LABEL
    )
    return (
        features_df
        if after is None
        else features_df.filter(F.col("stock_date") > after)
    )


def serving_features(
    inventory: DataFrame,
    parts: DataFrame,
    as_trained: bool = False,
    part_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Build features on the latest stock date for all known parts, or for ``part_ids`` using only their rows.

    By default, demand and receipts are averaged over the part's full history, despite the column names.
    With ``as_trained`` they cover the last 7 and 14 rows, exactly as in :func:`training_features`.
    """
    if as_trained:
        return _recent_features(inventory, parts, part_ids).filter(
            F.col("stock_date") == latest_stock_date(inventory)
        )
    return _full_history_features(inventory, parts, part_ids).drop("history_rows")


def feature_skew(inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Join both variants of :func:`serving_features` to measure training-serving skew."""
    column_aliases = {
        "demand_avg_7d": "demand_avg",
        "demand_std_7d": "demand_std",
        "receipt_avg_14d": "receipt_avg",
        "days_of_cover": "days_of_cover",
    }

    def prefix_columns(prefix: str) -> list[str]:
        return [
            f"{column} AS {prefix}_{alias}" for column, alias in column_aliases.items()
        ]

    join_keys = ["part_id", "stock_date"]
    serving_df = _full_history_features(inventory, parts).selectExpr(
        *join_keys, "history_rows", *prefix_columns("served")
    )
    return serving_df.join(
        _recent_features(inventory, parts).selectExpr(
            *join_keys, *prefix_columns("window")
        ),
        join_keys,
    )


def _with_label(days: DataFrame, parts: DataFrame) -> DataFrame:
    lookahead_df = days.withColumn(
        "lowest_ahead",
        F.min("closing_stock").over(part_date_window().rowsBetween(1, HORIZON_ROWS)),
    )
    label = F.expr("if(lowest_ahead <= safety_stock, 1, 0)")
    return lookahead_df.join(
        _select_part_features(parts), "part_id", "left"
    ).withColumn(LABEL, label)


def _with_recent_flows(days: DataFrame) -> DataFrame:
    return days.withColumns(
        {
            "demand_avg_7d": trailing_mean(
                "consumed_quantity", part_date_window(), DEMAND_ROWS
            ),
            "demand_std_7d": trailing_stddev(
                "consumed_quantity", part_date_window(), DEMAND_ROWS
            ),
            "receipt_avg_14d": trailing_mean(
                "received_quantity", part_date_window(), RECEIPT_ROWS
            ),
        }
    )


def _recent_features(
    inventory: DataFrame, parts: DataFrame, part_ids: Sequence[str] | None = None
) -> DataFrame:
    """Build training features for each known part's latest row, shuffling only the lookback rows for its windows."""
    daily_df = deduplicate_inventory(inventory, "closing_stock", *FLOWS)
    rows_per_part = ROWS_BACK + 1
    # Duplicates share a dense rank, so each task can filter its rows locally before deduplication.
    recency_rank = F.dense_rank().over(
        Window.partitionBy("part_id").orderBy(F.desc("stock_date"))
    )
    recent_df = (
        filter_by_values(inventory, "part_id", part_ids)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= rows_per_part)
    )
    ranked_df = top_n_rows(
        deduplicate_inventory(recent_df, "closing_stock", *FLOWS),
        [F.desc("stock_date")],
        rows_per_part,
        per=["part_id"],
    )
    return _inputs(
        _with_recent_flows(ranked_df)
        .filter("list_rank = 1")
        .join(_select_part_features(parts), "part_id"),
        daily_df,
    )


def _full_history_features(
    inventory: DataFrame, parts: DataFrame, part_ids: Sequence[str] | None = None
) -> DataFrame:
    history_df = (
        deduplicate_inventory(
            filter_by_values(inventory, "part_id", part_ids), "closing_stock", *FLOWS
        )
        .groupBy("part_id")
        .agg(
            F.max("stock_date").alias("stock_date"),
            *[
                F.max_by(name, "stock_date").alias(name)
                for name in ("closing_stock", *FLOWS)
            ],
            F.avg("consumed_quantity").alias("demand_avg_7d"),
            F.stddev_samp("consumed_quantity").alias("demand_std_7d"),
            F.avg("received_quantity").alias("receipt_avg_14d"),
            F.count("*").alias("history_rows"),
        )
    )
    is_current = F.col("stock_date") == latest_stock_date(inventory)
    snapshot_df = imputation_df = materialize(
        history_df.filter(is_current).join(_select_part_features(parts), "part_id")
    )
    if part_ids is not None:
        imputation_df = deduplicate_inventory(
            inventory.filter(is_current), *FLOWS
        ).join(parts, "part_id", "left_semi")
    return _inputs(snapshot_df, imputation_df, "history_rows")


def _inputs(
    rows: DataFrame, imputation_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Impute null means with medians from ``imputation_df`` and null stddevs with 0, then derive the other features."""
    filled_df = rows.withColumn(
        "medians", integer_medians(imputation_df, FLOWS)
    ).withColumns(
        {
            "demand_avg_7d": F.expr(
                "coalesce(demand_avg_7d, medians['consumed_quantity'])"
            ),
            "demand_std_7d": F.expr("coalesce(demand_std_7d, 0)"),
            "receipt_avg_14d": F.expr(
                "coalesce(receipt_avg_14d, medians['received_quantity'])"
            ),
        }
    )
    return filled_df.select(
        "part_id",
        "stock_date",
        "category",
        "closing_stock",
        "safety_stock",
        "lead_time_days",
        "demand_avg_7d",
        "demand_std_7d",
        "receipt_avg_14d",
        F.expr(
            "closing_stock / if(demand_avg_7d < 1, 1, demand_avg_7d) AS days_of_cover"
        ),
        F.expr("bigint(closing_stock) - safety_stock AS safety_stock_gap"),
        *calendar_features("stock_date"),
        *extra_columns,
    )


def _select_part_features(parts: DataFrame) -> DataFrame:
    return parts.select("part_id", "category", "safety_stock", "lead_time_days")
