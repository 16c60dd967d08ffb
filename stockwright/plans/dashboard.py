"""Queries for the dashboard overview page and selection lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.analytics import overview, views
from stockwright.operators.joins import union_all
from stockwright.sources.extracts import read_tables, register_tables

VIEW_MEASURES = {
    "supplier_performance": "total_orders",
    "monthly_supplier_delivery": "delivered_orders",
    "inventory_summary": "safety_stock_days",
}
VIEW_TOTALS_SQL = """
    SELECT :view AS view_name, count(*) AS row_count, coalesce(sum(IDENTIFIER(:measure)), 0) AS measure_total
    FROM IDENTIFIER(:view)
"""


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five top-level supply chain KPIs."""
    return overview.executive_kpis(
        **read_tables(
            spark, folder, "suppliers", "parts", "purchase_orders", "inventory"
        )
    )


def executive_kpi_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Format the executive KPIs as labelled text for dashboard tiles."""
    return overview.kpi_tiles(executive_kpis(spark, folder))


def parts_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item master in id order, flagging possible bill-of-materials roots."""
    return overview.parts_catalog(**read_tables(spark, folder, "parts"))


def newest_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 200 most recent open orders."""
    return overview.newest_open_orders(
        **read_tables(spark, folder, "purchase_orders", "parts", "suppliers")
    )


def reporting_views_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three reporting views and return a control total for each."""
    register_tables(spark, folder, "suppliers", "parts", "purchase_orders", "inventory")
    views.register_views(spark)
    return union_all(
        views.run_sql(spark, VIEW_TOTALS_SQL, {"view": view, "measure": measure})
        for view, measure in VIEW_MEASURES.items()
    )
