"""Customer demand by product and the resulting dependent demand for components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.analytics.bom import get_valid_edges
from stockwright.functions.arithmetic import QUANTITY_TYPE, extended_cost
from stockwright.functions.dates import month_start
from stockwright.functions.scientific import product, rounded, scientific, total
from stockwright.functions.windows import trailing_stddev, trailing_mean
from stockwright.operators import paths
from stockwright.operators.joins import materialize_with_size


def product_demand_windows(sales_orders: DataFrame) -> DataFrame:
    """Compute each product's daily demand from its first to its last order, with trailing 7-day statistics.

    Days without orders are zero-filled. The mean and standard deviation exclude the current day, so they can
    serve as a forecast for that day.
    """
    order_window = Window.partitionBy("product_id").orderBy("order_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("order_date").over(order_window), 1), "order_date"
    )
    daily_demand = (
        _get_valid_sales(sales_orders)
        .groupBy("product_id", "order_date")
        .agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
        .withColumn("until", fill_end_date)
        .withColumn("demand_date", F.explode(F.sequence("order_date", "until")))
        .selectExpr(
            "product_id",
            "demand_date",
            "if(demand_date = order_date, orders, 0) AS order_count",
            "if(demand_date = order_date, units, 0) AS units",
        )
    )
    demand_window = Window.partitionBy("product_id").orderBy("demand_date")
    return daily_demand.withColumns(
        {
            "demand_avg_7d": trailing_mean("units", demand_window, 7),
            "demand_std_7d": trailing_stddev("units", demand_window, 7),
        }
    )


def material_demand(
    sales_orders: DataFrame, bom: DataFrame, parts: DataFrame
) -> DataFrame:
    """Compute gross monthly quantity and cost for each component of the products sold, ignoring stock and lead times.

    Before the join, sales are pre-aggregated by product and month, and paths by product and part. Only products
    with sales are exploded.
    """
    monthly_sales = materialize_with_size(
        _get_valid_sales(sales_orders)
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(F.expr(scientific("sum(quantity)")).alias("units"))
        .join(parts.selectExpr("part_id AS product_id"), "product_id", "left_semi")
    )
    unit_requirements = (
        paths.path_totals(
            get_valid_edges(bom), sources=monthly_sales.frame.select("product_id")
        )
        .groupBy(F.col("source").alias("product_id"), F.col("target").alias("part_id"))
        .agg(F.collect_list("quantity").alias("terms"))
        .selectExpr("product_id", "part_id", f"{total('terms')} AS per_unit")
    )
    # Pre-aggregate by exponent to keep the collected list small, even for a part that every product uses.
    gross_requirements = (
        unit_requirements.join(monthly_sales.join_side, "product_id")
        .withColumn("need", F.expr(product("per_unit", "units")))
        .groupBy("part_id", "month", "need.exponent")
        .agg(F.sum("need.digits").alias("digits"), F.count("*").alias("products"))
        .groupBy("part_id", "month")
        .agg(
            F.collect_list(F.expr(scientific("digits", "exponent"))).alias("terms"),
            F.sum("products").alias("count"),
        )
        .withColumn("need", F.expr(total("terms")))
        .selectExpr(
            "part_id",
            "month",
            f"{rounded(QUANTITY_TYPE, 'need')} AS required_quantity",
            "count AS product_count",
        )
    )
    required_cost = extended_cost("required_quantity").alias("required_cost")
    return gross_requirements.join(parts, "part_id").select(
        *gross_requirements.columns, required_cost
    )


def _get_valid_sales(sales_orders: DataFrame) -> DataFrame:
    valid_orders = sales_orders.filter("order_date IS NOT NULL AND quantity > 0")
    return valid_orders.select(
        "order_id", "product_id", "order_date", "quantity"
    ).distinct()
