"""Queries on suppliers and their deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.analytics import suppliers
from stockwright.operators.joins import filter_by_values
from stockwright.sources.extracts import read_table, read_tables


def supplier_performance(
    spark: SparkSession, folder: str, region: str | None = None
) -> DataFrame:
    """Return each supplier's on-time rate, delay, actual lead time and reliability percentile."""
    return suppliers.supplier_performance(
        **read_tables(spark, folder, "suppliers", "purchase_orders"), region=region
    )


def monthly_supplier_delivery(
    spark: SparkSession, folder: str, supplier_ids: list[str] | None = None
) -> DataFrame:
    """Return the delivery count and on-time rate per supplier and month."""
    orders_df = read_table(spark, folder, "purchase_orders")
    return suppliers.monthly_supplier_delivery(
        filter_by_values(orders_df, "supplier_id", supplier_ids)
    )


def high_risk_suppliers(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the suppliers with the lowest on-time rates (ten by default)."""
    return suppliers.high_risk_suppliers(
        **read_tables(spark, folder, "suppliers", "purchase_orders"), count=count
    )


def supplier_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return aggregate supplier performance for each region with deliveries."""
    return suppliers.supplier_regions(
        **read_tables(spark, folder, "suppliers", "purchase_orders")
    )


def supplier_register_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve most reliable suppliers overall and in each region."""
    return suppliers.supplier_register(
        **read_tables(spark, folder, "suppliers", "purchase_orders")
    )


def top_supplier_trend(
    spark: SparkSession, folder: str, count: int = 5, region: str | None = None
) -> DataFrame:
    """Return the monthly on-time rate of the most reliable suppliers (five by default)."""
    tables = read_tables(spark, folder, "suppliers", "purchase_orders")
    return suppliers.top_supplier_trend(**tables, count=count, region=region)


def approx_supplier_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and tail quantiles of each supplier's delay and lead time."""
    return suppliers.approx_delay_quantiles(
        **read_tables(spark, folder, "purchase_orders")
    )


def approx_monthly_sourcing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of active suppliers and purchased parts per region, by month and year to date."""
    return suppliers.approx_sourcing_counts(
        **read_tables(spark, folder, "suppliers", "purchase_orders")
    )
