"""Shortage reports combining purchase orders and inventory: projected breaches and the impact of late deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.analytics.inventory import deduplicate_inventory
from stockwright.functions.terms import (
    IS_BREACH,
    IS_DELIVERED,
    IS_ON_TIME,
    IS_OPEN,
    IS_STOCKOUT,
)
from stockwright.operators.checkpoints import materialize, materialize_with_metrics
from stockwright.operators.joins import lookup


def projected_stock_position(
    inventory: DataFrame,
    parts: DataFrame,
    purchase_orders: DataFrame,
    horizon_days: int = 14,
) -> DataFrame:
    """Project the first safety stock breach date for each known part with a closing balance on the latest stock date.

    Stock decreases by the part's average daily consumption and increases by open orders on their promised date.
    Overdue orders are reported but excluded from the projection.
    """
    as_of_date = F.lit(inventory.agg(F.max("stock_date")).first()[0]).cast("date")
    days_ahead = range(1, horizon_days + 1)
    stock = (
        deduplicate_inventory(inventory, "consumed_quantity", "closing_stock")
        .groupBy("part_id")
        .agg(
            F.max(
                F.when(F.col("stock_date") == as_of_date, F.col("closing_stock"))
            ).alias("closing_stock"),
            F.expr("coalesce(sum(consumed_quantity), 0) AS consumed"),
            F.expr("greatest(count(consumed_quantity), 1) AS days"),
        )
        .filter("closing_stock IS NOT NULL")
    )
    supply = (
        purchase_orders.filter(f"{IS_OPEN} AND quantity > 0")
        .filter(F.col("promised_date") <= F.date_add(as_of_date, horizon_days))
        .select(
            "po_id",
            "part_id",
            "quantity",
            F.datediff("promised_date", as_of_date).alias("due_in"),
        )
        .distinct()
        .groupBy("part_id")
        .agg(
            F.expr("sum(if(due_in <= 0, quantity, 0)) AS overdue_quantity"),
            *[
                F.expr(
                    f"sum(if(due_in BETWEEN 1 AND {day}, quantity, 0)) AS due_by_{day}"
                )
                for day in days_ahead
            ],
        )
    )
    # Cross-multiply by the day count to avoid rounding error, so a projection exactly at safety stock is a breach.
    breach_offsets = [
        F.expr(
            f"if((due_by_{day} + closing_stock - safety_stock) * days <= {day} * consumed, {day}, NULL)"
        )
        for day in days_ahead
    ]
    return (
        stock.join(parts.select("part_id", "safety_stock"), "part_id")
        .join(supply, "part_id", "left")
        .fillna(0, supply.columns[1:])
        .select(
            "part_id",
            "closing_stock",
            "safety_stock",
            F.expr("consumed / days AS daily_demand"),
            F.col(f"due_by_{horizon_days}").alias("due_quantity"),
            "overdue_quantity",
            F.date_add(as_of_date, F.coalesce(*breach_offsets)).alias(
                "first_breach_date"
            ),
        )
    )


def late_orders_during_shortage(
    purchase_orders: DataFrame, inventory: DataFrame, parts: DataFrame
) -> DataFrame:
    """Return late deliveries whose part was at or below safety stock between the promised and actual delivery dates.

    Delay intervals are deduplicated by part and both dates, and the range join to shortage days is bucketed
    by week. This avoids a Cartesian product of orders and days for high-volume parts.
    """
    safety_levels = parts.filter("safety_stock IS NOT NULL").select(
        "part_id", "safety_stock"
    )
    shortages = (
        deduplicate_inventory(inventory, "closing_stock")
        .join(safety_levels, "part_id")
        .filter(f"{IS_BREACH} OR {IS_STOCKOUT}")
    )
    shortage_days, date_bounds = materialize_with_metrics(
        shortages, F.min("stock_date"), F.max("stock_date")
    )
    min_date, max_date = (F.lit(day).cast("date") for day in date_bounds)
    interval_keys = ["part_id", "promised_date", "actual_delivery_date"]
    late_orders = materialize(
        purchase_orders.filter(f"{IS_DELIVERED} AND NOT {IS_ON_TIME}")
        .filter(
            (F.col("actual_delivery_date") > min_date)
            & (F.col("promised_date") <= max_date)
        )
        .select("po_id", "supplier_id", *interval_keys)
        .distinct()
    )
    weeks = F.sequence(
        _week_index(F.greatest("promised_date", min_date)),
        _week_index(F.least("actual_delivery_date", max_date)),
    )
    shortage_stats = (
        late_orders.select(interval_keys)
        .distinct()
        .withColumn("week", F.explode(weeks))
        .join(
            shortage_days.withColumn("week", _week_index(F.col("stock_date"))),
            ["part_id", "week"],
        )
        .filter("stock_date >= promised_date AND stock_date < actual_delivery_date")
        .groupBy(interval_keys)
        .agg(
            F.count_if(F.expr(IS_BREACH)).alias("breach_days"),
            F.count_if(F.expr(IS_STOCKOUT)).alias("stockout_days"),
            F.min("closing_stock").alias("min_stock"),
        )
        .filter("breach_days > 0")
    )
    delay_days = F.datediff("actual_delivery_date", "promised_date").alias("delay_days")
    return late_orders.join(lookup(shortage_stats), interval_keys).select(
        "po_id",
        "supplier_id",
        "part_id",
        delay_days,
        "breach_days",
        "stockout_days",
        "min_stock",
    )


def _week_index(date_col: Column) -> Column:
    return F.floor(F.unix_date(date_col) / 7)
