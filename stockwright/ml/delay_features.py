"""Features for the late-delivery model: order attributes, part attributes and prior supplier history."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ratio_or_zero
from stockwright.functions.dates import calendar_features
from stockwright.functions.terms import DELAY_DAYS, HAS_ARRIVED, IS_DELIVERED, IS_OPEN
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import filter_by_values, lookup, filter_by_keys
from stockwright.operators.running import slice_by_quantiles, totals_before

ORDER_INPUTS = [
    "po_id",
    "order_date",
    "supplier_id",
    "part_id",
    "category",
    "lead_time_days",
    "quantity",
    "unit_price",
]
RECORD = [
    "supplier_prior_delay_rate",
    "supplier_prior_avg_delay",
    "supplier_prior_orders",
]
DAILY_AMOUNTS = ["orders", "late_orders", "days_late"]
IS_TRAINING_ROW = f"{IS_DELIVERED} AND supplier_id IS NOT NULL"


def label_orders(purchase_orders: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated delivered orders that have a supplier, with ``delay_days`` and the ``delay_flag`` label.

    Orders with no delivery date have a null ``delay_days`` and are labelled on time.
    """
    orders = purchase_orders.filter(IS_TRAINING_ROW)
    orders = orders.selectExpr(
        "po_id", "supplier_id", "order_date", *columns, f"{DELAY_DAYS} AS delay_days"
    )
    return orders.distinct().withColumn(
        "delay_flag", F.expr("if(delay_days > 0, 1, 0)")
    )


def orders_with_supplier_history(
    purchase_orders: DataFrame, *columns: str, after: datetime.date | None = None
) -> DataFrame:
    """Return :func:`label_orders` with features from each supplier's preceding orders, sorted by date and then ID.

    If ``after`` is set, only later orders are sorted and returned. The rest are pre-aggregated into one row per
    supplier with a null date, so they still contribute to the running totals.
    """
    group_cols = ["supplier_id"]
    sort_cols = ["order_date", "po_id"]
    metrics = {
        "orders": F.lit(1),
        "late_orders": F.col("delay_flag"),
        "dated_orders": F.expr("int(delay_days IS NOT NULL)"),
        "days_late": F.col("delay_days"),
    }
    orders = label_orders(purchase_orders, *columns)
    in_range = _is_after(after)
    if after is not None:
        sum_exprs = [F.sum(metric).alias(name) for name, metric in metrics.items()]
        prior_totals = (
            orders.filter(~in_range | F.isnull("order_date"))
            .groupBy(*group_cols)
            .agg(*sum_exprs)
        )
        orders = (
            orders.filter(in_range)
            .withColumns(metrics)
            .unionByName(prior_totals, allowMissingColumns=True)
        )
        metrics = {name: F.col(name) for name in metrics}
    sliced = slice_by_quantiles(
        orders,
        [*group_cols, *sort_cols],
        keys_like=purchase_orders.filter(IS_TRAINING_ROW).filter(in_range),
    )
    running_totals = totals_before(sliced, group_cols, sort_cols, metrics).filter(
        in_range
    )
    return running_totals.withColumns(_supplier_history_features("dated_orders")).drop(
        *metrics
    )


def orders_with_point_in_time_history(
    purchase_orders: DataFrame, *columns: str
) -> DataFrame:
    """Return :func:`label_orders` with supplier history from orders placed and delivered before each order date."""
    daily_history = aggregate_daily_history(
        purchase_orders, counts_from="greatest(order_date, actual_delivery_date)"
    )
    return with_prior_history(label_orders(purchase_orders, *columns), daily_history)


def training_features(
    purchase_orders: DataFrame,
    parts: DataFrame,
    known_outcomes_only: bool = False,
    after: datetime.date | None = None,
) -> DataFrame:
    """Build one labelled feature row per delivered order, optionally limited to orders placed ``after`` a date.

    No row depends on a later order. However, supplier history includes earlier orders that had not yet been delivered
    on the order date, unless ``known_outcomes_only`` is set.
    """
    columns = ["part_id", "quantity", "unit_price"]
    if known_outcomes_only:
        orders = orders_with_point_in_time_history(purchase_orders, *columns).filter(
            _is_after(after)
        )
    else:
        orders = orders_with_supplier_history(purchase_orders, *columns, after=after)
    return orders.join(_select_part_features(parts), "part_id", "left").select(
        *ORDER_INPUTS,
        *calendar_features("order_date"),
        *RECORD,
        "delay_flag",
        "delay_days",
    )


def serving_features(
    purchase_orders: DataFrame,
    parts: DataFrame,
    suppliers: DataFrame,
    po_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Build features for every open order with a known part and supplier.

    If ``po_ids`` is given, only those orders are included and only their suppliers' history is aggregated.
    """
    orders = history = purchase_orders
    if po_ids is not None:
        orders = materialize(filter_by_values(purchase_orders, "po_id", po_ids))
        history = filter_by_keys(purchase_orders, orders, ["supplier_id"])
    return open_order_features(
        orders, aggregate_daily_history(history), parts, suppliers
    )


def point_in_time_features(purchase_orders: DataFrame) -> DataFrame:
    """Return supplier history features as of each delivered order's order date, avoiding target leakage."""
    return orders_with_point_in_time_history(purchase_orders).selectExpr(
        "po_id",
        "supplier_id",
        "order_date",
        "supplier_prior_orders AS known_orders",
        "supplier_prior_delay_rate AS known_delay_rate",
        "supplier_prior_avg_delay AS known_avg_delay",
        "delay_flag",
    )


def open_order_features(
    orders: DataFrame,
    daily_history: DataFrame,
    parts: DataFrame,
    suppliers: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Build features for the open rows of ``orders``, using the output of :func:`aggregate_daily_history`."""
    open_orders = orders.filter(IS_OPEN).select(
        *extra_cols, *[name for name in ORDER_INPUTS if name in orders.columns]
    )
    return (
        with_prior_history(open_orders.distinct(), daily_history)
        .join(suppliers.select("supplier_id"), "supplier_id")
        .join(_select_part_features(parts), "part_id")
        .select(*extra_cols, *ORDER_INPUTS, *calendar_features("order_date"), *RECORD)
    )


def aggregate_daily_history(
    purchase_orders: DataFrame, counts_from: str = "order_date"
) -> DataFrame:
    """Aggregate deliveries that have a delivery date by supplier and the SQL date expression ``counts_from``."""
    deliveries = purchase_orders.filter(
        f"{HAS_ARRIVED} AND supplier_id IS NOT NULL"
    ).selectExpr(
        "po_id",
        "supplier_id",
        f"{counts_from} AS order_date",
        f"{DELAY_DAYS} AS delay_days",
    )
    return (
        deliveries.distinct()
        .groupBy("supplier_id", "order_date")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("delay_days") > 0).alias("late_orders"),
            F.sum("delay_days").alias("days_late"),
        )
    )


def prune_history_for_orders(orders: DataFrame, daily_history: DataFrame) -> DataFrame:
    """Filter daily history to the suppliers in ``orders``, rolling up the days before each one's first order."""
    cutoff_dates = lookup(
        orders.groupBy("supplier_id").agg(
            F.date_sub(F.min("order_date"), 1).alias("eve")
        )
    )
    return (
        daily_history.join(cutoff_dates, "supplier_id")
        .groupBy("supplier_id", F.greatest("order_date", "eve").alias("order_date"))
        .agg(*[F.sum(name).alias(name) for name in DAILY_AMOUNTS])
    )


def with_prior_history(orders: DataFrame, daily_history: DataFrame) -> DataFrame:
    """Add supplier features by summing :func:`aggregate_daily_history` over the days before each order date.

    The order dates are unioned into the history so that a single running total covers them all. The window spans
    days rather than orders, so partitions stay small even for the highest-volume supplier.
    """
    join_keys = ["supplier_id", "order_date"]
    prior_days_window = Window.partitionBy("supplier_id").orderBy(
        F.unix_date("order_date")
    )
    prior_days_window = prior_days_window.rangeBetween(Window.unboundedPreceding, -1)
    sum_exprs = {
        name: F.coalesce(F.sum(name).over(prior_days_window), F.lit(0))
        for name in DAILY_AMOUNTS
    }
    order_keys = orders.select(*join_keys, F.lit(True).alias("asked")).distinct()
    totals = (
        daily_history.unionByName(order_keys, allowMissingColumns=True)
        .withColumns(sum_exprs)
        .filter("asked")
    )
    return orders.join(
        totals.withColumns(_supplier_history_features("orders")).select(
            *join_keys, *RECORD
        ),
        join_keys,
    )


def _is_after(cutoff: datetime.date | None) -> Column:
    return F.lit(True) if cutoff is None else F.col("order_date") > cutoff


def _supplier_history_features(dated_orders: str) -> dict[str, Column]:
    return {
        "supplier_prior_delay_rate": ratio_or_zero(
            F.col("late_orders"), F.col("orders")
        ),
        "supplier_prior_avg_delay": ratio_or_zero(
            F.col("days_late"), F.col(dated_orders)
        ),
        "supplier_prior_orders": F.col("orders"),
    }


def _select_part_features(parts: DataFrame) -> DataFrame:
    return parts.select("part_id", "category", "lead_time_days")
