"""Queries on the inventory ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.analytics import inventory, ledger, shortages
from stockwright.sources.extracts import read_tables


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each part's current and average stock, receipts, consumption and low-stock days."""
    return inventory.inventory_summary(
        **read_tables(spark, folder, "inventory", "parts")
    )


def inventory_risk_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count tracked parts, parts with any stockout, and parts with any safety stock breach."""
    return inventory.risk_counters(**read_tables(spark, folder, "inventory", "parts"))


def inventory_risk_top_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifteen parts with the highest inventory risk, in long format for charting."""
    return inventory.top_risk_parts(**read_tables(spark, folder, "inventory", "parts"))


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return each part's inventory turnover and days of supply."""
    return inventory.turnover(**read_tables(spark, folder, "inventory", "parts"))


def inventory_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory value and stockouts per day and category."""
    return inventory.value_history(**read_tables(spark, folder, "inventory", "parts"))


def safety_stock_breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each continuous period in which a part was at or below safety stock."""
    return inventory.breach_episodes(**read_tables(spark, folder, "inventory", "parts"))


def inventory_ledger_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily inventory records with a balance mismatch, a carry-over mismatch or a preceding date gap."""
    return ledger.ledger_breaks(**read_tables(spark, folder, "inventory"))


def stock_ledger_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the inventory ledger forward using the stock movements."""
    return ledger.roll_forward(
        **read_tables(spark, folder, "inventory", "stock_movements")
    )


def projected_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each part's first projected safety stock breach in the next 14 days."""
    return shortages.projected_stock_position(
        **read_tables(spark, folder, "inventory", "parts", "purchase_orders")
    )


def late_orders_during_shortage(spark: SparkSession, folder: str) -> DataFrame:
    """Return late deliveries whose part had a shortage while the order was outstanding."""
    return shortages.late_orders_during_shortage(
        **read_tables(spark, folder, "purchase_orders", "inventory", "parts")
    )
