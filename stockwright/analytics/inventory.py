"""Reports on historical inventory levels relative to safety stock.

Rows are deduplicated before any window function, so each part's window has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import sum_money, rounded_ratio
from stockwright.functions.terms import IS_BREACH, IS_STOCKOUT
from stockwright.operators.ranking import top_n_rows

# Per-part aggregates over daily inventory, shared by the batch report, the SQL view and the streaming query.
SUMMARY_MEASURES = [
    "max(stock_date) AS latest_date",
    "max_by(closing_stock, stock_date) AS current_stock",
    f"{rounded_ratio('sum(closing_stock)', 'count(*)')} AS avg_stock",
    "sum(consumed_quantity) AS total_consumed",
    "sum(received_quantity) AS total_received",
    f"count_if({IS_BREACH}) AS safety_stock_days",
    f"count_if({IS_STOCKOUT}) AS stockout_days",
]

# Join names and categories after the aggregation to avoid carrying them on every daily row.
SUMMARY_SQL = f"""
    WITH days AS (
        SELECT DISTINCT part_id, stock_date, received_quantity, consumed_quantity, closing_stock
        FROM {{inventory}}
    ), totals AS (
        SELECT part_id, {", ".join(SUMMARY_MEASURES)}
        FROM days JOIN {{parts}} USING (part_id)
        GROUP BY part_id
    )
    SELECT *
    FROM (SELECT part_id, part_name, category, safety_stock FROM {{parts}}) JOIN totals USING (part_id)
"""


def deduplicate_inventory(inventory: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on part, date and the given columns, pruning all other columns before the shuffle."""
    return inventory.select("part_id", "stock_date", *columns).distinct()


def latest_stock_date(inventory: DataFrame) -> Column:
    """Return the latest ``stock_date`` across all parts as a scalar subquery."""
    return inventory.agg(F.max("stock_date")).scalar()


def get_latest_stock(inventory: DataFrame) -> DataFrame:
    """Return each part's latest ``stock_date`` and its ``closing_stock`` on that date."""
    return inventory.groupBy("part_id").agg(
        F.max("stock_date").alias("stock_date"),
        F.max_by("closing_stock", "stock_date").alias("closing_stock"),
    )


def part_date_window() -> WindowSpec:
    """Return a window partitioned by part and ordered by date."""
    return Window.partitionBy("part_id").orderBy("stock_date")


def inventory_summary(inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Summarize stock levels, movements, breach days and stockout days over each known part's full history."""
    return inventory.sparkSession.sql(SUMMARY_SQL, inventory=inventory, parts=parts)


def risk_counters(inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Return one row counting the known parts in inventory, those with stockouts and those with safety stock breaches."""
    part_stats = inventory.groupBy("part_id").agg(
        F.min("closing_stock").alias("closing_stock"),
        F.bool_or(F.expr(IS_STOCKOUT)).alias("ran_out"),
    )
    return part_stats.join(parts, "part_id").agg(
        F.count("*").alias("parts_tracked"),
        F.count_if("ran_out").alias("parts_with_stockouts"),
        F.count_if(F.expr(IS_BREACH)).alias("parts_with_breaches"),
    )


def top_risk_parts(
    inventory: DataFrame, parts: DataFrame, count: int = 15
) -> DataFrame:
    """Return the top parts by stockout days, then breach days, unpivoted to one row per part and measure."""
    measures = ["stockout_days", "safety_stock_days"]
    top_parts = top_n_rows(
        inventory_summary(inventory, parts), [*map(F.desc, measures), "part_id"], count
    )
    return top_parts.unpivot(
        ["list_rank", "part_id", "part_name"], measures, "measure", "day_count"
    )


def turnover(inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute inventory turnover (consumption / average stock) and days of supply for the tracked period."""
    totals = (
        deduplicate_inventory(inventory, "consumed_quantity", "closing_stock")
        .groupBy("part_id")
        .agg(
            F.count("*").alias("days_tracked"),
            F.avg("closing_stock").alias("avg_stock"),
            F.sum("consumed_quantity").alias("total_consumed"),
        )
    )
    return (
        parts.select("part_id", "category")
        .join(totals, "part_id")
        .withColumn("turnover", F.try_divide("total_consumed", "avg_stock"))
        .withColumn("days_of_supply", F.try_divide("days_tracked", "turnover"))
    )


def value_history(inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Aggregate inventory value, stockouts and breaches by day and category. Missing days are not forward-filled."""
    daily_stock = deduplicate_inventory(inventory, "closing_stock").join(
        parts, "part_id"
    )
    return daily_stock.groupBy("stock_date", "category").agg(
        F.count("*").alias("parts_tracked"),
        sum_money(F.col("closing_stock") * F.col("unit_cost")).alias("inventory_value"),
        F.count_if(F.expr(IS_STOCKOUT)).alias("stockout_parts"),
        F.count_if(F.expr(IS_BREACH)).alias("breached_parts"),
    )


def breach_episodes(inventory: DataFrame, parts: DataFrame) -> DataFrame:
    """Group consecutive rows at or below safety stock into episodes, with their minimum stock and recovery date.

    Uses gaps-and-islands: the running count of non-breach rows identifies an episode. Missing days do not end one.
    """
    safety_levels = parts.filter("safety_stock IS NOT NULL").select(
        "part_id", "safety_stock"
    )
    is_breach = F.expr(IS_BREACH)
    daily_stock = deduplicate_inventory(inventory, "closing_stock").join(
        safety_levels, "part_id"
    )
    daily_stock = daily_stock.withColumns(
        {
            "episode": F.count_if(~is_breach).over(part_date_window()),
            "next_date": F.lead("stock_date").over(part_date_window()),
        }
    )
    return (
        daily_stock.filter(is_breach)
        .groupBy("part_id", "episode")
        .agg(
            F.min("stock_date").alias("start_date"),
            F.max("stock_date").alias("end_date"),
            F.count("*").alias("breach_days"),
            F.count_if(F.expr(IS_STOCKOUT)).alias("stockout_days"),
            F.min("closing_stock").alias("min_stock"),
            F.max_by("next_date", "stock_date").alias("recovered_on"),
        )
        .drop("episode")
    )
