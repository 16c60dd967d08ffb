"""Queries that run a stream over the available files and return its output table.

Given a ``store`` root path, each stream resumes from its checkpoint there. Otherwise it starts in a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.ml.registry import saved_model
from stockwright.ml.tasks import DELAY
from stockwright.plans.models import OPEN_ORDER_TABLES
from stockwright.session import new_work_folder
from stockwright.sources.extracts import read_tables, stream_table
from stockwright.sources.store import Store
from stockwright.streaming import orders, stock
from stockwright.streaming.sink import run_available_now


def stream_po_export_ingest(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Ingest the export files and return the latest record for each order."""
    target_store = _open_store(spark, store)
    run_available_now(
        orders.export_ingest_stream(
            target_store, stream_table(spark, folder, "po_export_lines")
        )
    )
    return target_store.read(orders.EXPORTED_ORDERS)


def stream_supplier_on_time(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Compute each supplier's open orders and on-time rate from the change feed."""
    target_store = _open_store(spark, store)
    run_available_now(
        orders.supplier_on_time_stream(
            target_store, stream_table(spark, folder, "po_changes")
        )
    )
    return target_store.read(orders.SUPPLIER_ON_TIME)


def stream_delay_scoring(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Predict the delay probability for every change event that leaves an order open."""
    target_store = _open_store(spark, store)
    static_tables = read_tables(spark, folder, *OPEN_ORDER_TABLES)
    model = saved_model(spark, DELAY, folder)
    run_available_now(
        orders.delay_scoring_stream(
            target_store,
            stream_table(spark, folder, "po_changes"),
            model,
            **static_tables,
        )
    )
    return target_store.read(orders.DELAY_SCORES)


def stream_inventory_summary(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Update the inventory summary incrementally from incoming inventory records."""
    target_store = _open_store(spark, store)
    static_tables = read_tables(spark, folder, "parts")
    run_available_now(
        stock.inventory_summary_stream(
            target_store, stream_table(spark, folder, "inventory"), **static_tables
        )
    )
    return target_store.read(stock.INVENTORY_SUMMARY).drop("total_stock")


def stream_daily_stock_movements(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Aggregate the stock movement stream into daily receipts and consumption per part."""
    target_store = _open_store(spark, store)
    run_available_now(
        stock.daily_movements_stream(
            target_store, stream_table(spark, folder, "stock_movements")
        )
    )
    return target_store.read(stock.DAILY_MOVEMENTS)


def stream_safety_stock_alerts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the stock movements that triggered a safety stock breach."""
    target_store = _open_store(spark, store)
    static_tables = read_tables(spark, folder, "inventory", "parts")
    run_available_now(
        stock.safety_stock_alert_stream(
            target_store,
            stream_table(spark, folder, "stock_movements"),
            **static_tables,
        )
    )
    return target_store.read(stock.ALERTS)


def _open_store(spark: SparkSession, root: str | None) -> Store:
    return Store(spark, root or new_work_folder(spark, "stream"))
