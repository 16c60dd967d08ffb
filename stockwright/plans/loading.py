"""Queries that run a warehouse job against a new store and return the result."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.checkpoints import materialize_with_metrics
from stockwright.session import is_local, new_work_folder
from stockwright.sources.extracts import read_table, read_tables
from stockwright.sources.records import record_type_to_ddl, records_to_dataframe
from stockwright.sources.store import Store
from stockwright.warehouse import database, deliveries, export, load, orders, removal

JDBC_URL_SETTING = "spark.stockwright.jdbcUrl"
CHANGE_BATCHES = 3


def warehouse_load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load of the six extracts and return the audit row counts for each table."""
    audits = load.load_extracts(
        _create_store(spark), read_tables(spark, folder), replace=True
    )
    return records_to_dataframe(spark, audits, record_type_to_ddl(load.TableAudit))


def warehouse_load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the export lines to freshly loaded orders and return the audit line counts for each file."""
    store = _create_store(spark)
    load.load_extracts(
        store, read_tables(spark, folder, "suppliers", "parts", "purchase_orders")
    )
    return deliveries.append_delivery(
        store, read_table(spark, folder, "po_export_lines")
    )


def csv_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the six tables as CSV and verify that they read back unchanged."""
    audits = export.export_csv(
        spark, read_tables(spark, folder), new_work_folder(spark, "export")
    )
    return records_to_dataframe(spark, audits, record_type_to_ddl(export.ExportAudit))


def database_publish(
    spark: SparkSession, folder: str, replace: bool = False
) -> DataFrame:
    """Append the loadable rows to the database at ``spark.stockwright.jdbcUrl``, or overwrite if ``replace`` is set.

    A local session without that setting falls back to a new embedded Derby database, which is only visible to
    the current process.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None) or _temp_database_url(spark)
    valid_tables = load.loadable_rows(read_tables(spark, folder))
    published = database.publish_tables(
        spark, database.Database(url), valid_tables, replace
    )
    return records_to_dataframe(
        spark, published, record_type_to_ddl(database.Published)
    )


def inventory_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inventory history, append the last day as an incremental load, and return the surrogate keys."""
    inventory_df, (max_date,) = materialize_with_metrics(
        read_table(spark, folder, "inventory").distinct(), F.max("stock_date")
    )
    is_history = F.col("stock_date") < F.lit(max_date)
    store = _create_store(spark)
    for load_no, load_filter in enumerate([is_history, ~is_history], start=1):
        batch_df = inventory_df.filter(load_filter).withColumn(
            "load_no", F.lit(load_no)
        )
        with store.commit() as version:
            load.store_inventory(version, batch_df, replace=load_no == 1)
    return store.read("inventory").select(
        "part_id", "stock_date", "closing_stock", "load_no", "inventory_id"
    )


def part_cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the removal requests as cascading deletes and return the result for each requested part."""
    return removal.remove_parts(
        _create_store(spark),
        read_table(spark, folder, "part_removals"),
        read_tables(spark, folder),
    )


def purchase_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the full change feed into the purchase orders and return the result."""
    store = _create_store_with_orders(spark, folder)
    orders.replay_order_changes(
        store, read_table(spark, folder, "po_changes"), CHANGE_BATCHES
    )
    return orders.orders_with_last_change(store)


def monthly_delivery_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly delivery table, then refresh it incrementally from batches of the change feed."""
    store = _create_store_with_orders(spark, folder)
    orders.track_monthly_delivery(store)
    orders.replay_order_changes(
        store, read_table(spark, folder, "po_changes"), CHANGE_BATCHES
    )
    return store.read(orders.MONTHLY_DELIVERY)


def _temp_database_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_SETTING} to a database that all executors reach."
        )
    path = urlparse(new_work_folder(spark, "database")).path
    # Derby would otherwise write its log to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.field", "java.lang.System.err"
    )
    return f"jdbc:derby:{path};create=true"


def _create_store(spark: SparkSession) -> Store:
    return Store(spark, new_work_folder(spark, "store"))


def _create_store_with_orders(spark: SparkSession, folder: str) -> Store:
    store = _create_store(spark)
    # The range partitioning used for the write co-locates duplicates, so deduplication needs no extra shuffle.
    partitioned_df = read_table(spark, folder, "purchase_orders").repartitionByRange(
        "po_id"
    )
    with store.commit() as version:
        orders.append_orders(version, partitioned_df.distinct())
    return store
