"""Material requirements planning (MRP): quantities to make or buy, net of stock and open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.analytics.bom import get_valid_edges
from stockwright.analytics.inventory import get_latest_stock
from stockwright.functions.terms import IS_OPEN
from stockwright.operators import topology
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import materialize_with_size, union_all

HORIZON_DAYS = 14
DEMAND_TYPE = "decimal(38,3)"
POSITION_COLUMNS = ["sales_demand", "safety_stock", "on_hand", "on_order"]
NET_REQUIREMENT_SQL = "CAST(greatest(ceil(dependent_demand + sales_demand + safety_stock - on_hand - on_order), 0) AS decimal(38,0))"


def net_requirements(
    sales_orders: DataFrame,
    bom: DataFrame,
    parts: DataFrame,
    inventory: DataFrame,
    purchase_orders: DataFrame,
) -> DataFrame:
    """Compute each part's net requirement for the next 14 days, rounded up to whole units.

    Sales in the 14 days ending on the latest stock date serve as the forecast. The net requirement is sales demand
    plus dependent demand from parents plus safety stock, minus on-hand stock and open orders promised within the
    horizon. Parts are netted in low-level code order, so each part's stock is counted once.
    Requirements propagate through unknown ids. Edges within a cycle are excluded, as they have no topological order.
    """
    edges = materialize(
        topology.with_cycle_marks(get_valid_edges(bom))
        .filter("NOT in_cycle")
        .drop("in_cycle")
    )
    depths = topology.depths(edges).withColumnRenamed("id", "part_id")
    positions = (
        _compute_inventory_positions(sales_orders, parts, inventory, purchase_orders)
        .join(depths, "part_id", "full")
        .fillna(0)
    )
    pending = positions.withColumn("dependent_demand", F.lit(0).cast(DEMAND_TYPE))
    netted_levels = []
    while True:
        depth = len(netted_levels)
        level = materialize_with_size(
            pending.withColumn("net_requirement", F.expr(NET_REQUIREMENT_SQL)),
            joined=f"depth = {depth}",
        )
        netted_levels.append(level.frame.filter(F.col("depth") == depth))
        if not level.rows:
            break
        child_demand = edges.join(level.join_side, F.col("parent") == F.col("part_id"))
        child_demand = child_demand.groupBy(F.col("child").alias("part_id")).agg(
            F.expr("sum(net_requirement * quantity) AS used")
        )
        pending = level.frame.filter(F.col("depth") > depth).join(
            child_demand, "part_id", "left"
        )
        pending = pending.withColumn(
            "dependent_demand", F.expr("dependent_demand + coalesce(used, 0)")
        ).drop("used")
    known_parts = union_all(netted_levels).join(parts, "part_id", "left_semi")
    return known_parts.select(
        "part_id",
        "sales_demand",
        "dependent_demand",
        *POSITION_COLUMNS[1:],
        "net_requirement",
    )


def _compute_inventory_positions(
    sales_orders: DataFrame,
    parts: DataFrame,
    inventory: DataFrame,
    purchase_orders: DataFrame,
) -> DataFrame:
    """Compute ``POSITION_COLUMNS`` for every id with position data; quantities are null if missing and never negative."""
    as_of_date = F.lit(inventory.agg(F.max("stock_date")).first()[0]).cast("date")
    recent_sales = sales_orders.filter(
        F.col("order_date").between(
            F.date_sub(as_of_date, HORIZON_DAYS - 1), as_of_date
        )
    )
    due_orders = purchase_orders.filter(
        F.col("promised_date").between(
            F.date_add(as_of_date, 1), F.date_add(as_of_date, HORIZON_DAYS)
        )
    )

    def sum_by_part(
        orders: DataFrame, order_id_col: str, part_id_col: str, output_col: str
    ) -> DataFrame:
        valid_orders = (
            orders.filter("quantity > 0")
            .select(order_id_col, F.col(part_id_col).alias("part_id"), "quantity")
            .distinct()
        )
        return valid_orders.groupBy("part_id").agg(F.sum("quantity").alias(output_col))

    return (
        parts.selectExpr("part_id", "greatest(safety_stock, 0) AS safety_stock")
        .join(
            sum_by_part(recent_sales, "order_id", "product_id", "sales_demand"),
            "part_id",
            "full",
        )
        .join(
            get_latest_stock(inventory).selectExpr(
                "part_id", "greatest(closing_stock, 0) AS on_hand"
            ),
            "part_id",
            "full",
        )
        .join(
            sum_by_part(due_orders.filter(IS_OPEN), "po_id", "part_id", "on_order"),
            "part_id",
            "full",
        )
    )
