"""Streaming jobs for purchase-order exports and the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockwright.functions.terms import HAS_ARRIVED, IS_ON_TIME, IS_OPEN
from stockwright.ml.boosted import BoostedModel
from stockwright.ml.delay_features import (
    RECORD,
    aggregate_daily_history,
    open_order_features,
    prune_history_for_orders,
)
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup, filter_by_keys
from stockwright.sources.export_lines import filter_malformed_lines, parse_export_lines
from stockwright.sources.schemas import PO_CHANGES, PURCHASE_ORDERS
from stockwright.sources.store import Store, Version
from stockwright.sources.text_lines import assign_line_numbers, stream_text_files
from stockwright.streaming.sink import commit_each_batch
from stockwright.warehouse.orders import newer_changes, signed, update_delivery_counts

EXPORTED_ORDERS = "exported_orders"
MALFORMED_LINES = "malformed_export_lines"
LAST_LINE_ID = "last_landed_line_id"
FEED_ORDERS = "feed_orders"
SUPPLIER_ON_TIME = "live_supplier_on_time"
DELAY_SCORES = "order_change_delay_scores"

SUPPLIER_COUNTERS = {
    "order_count": "true",
    "open_orders": IS_OPEN,
    "delivered_orders": HAS_ARRIVED,
    "on_time_orders": f"{HAS_ARRIVED} AND {IS_ON_TIME}",
}


def export_ingest_stream(store: Store, po_export_lines: DataFrame) -> DataStreamWriter:
    """Upsert the latest record by ``line_id`` for each exported order, along with its occurrence count."""
    return commit_each_batch(po_export_lines, store, EXPORTED_ORDERS, _ingest_lines)


def csv_ingest_stream(store: Store, landing_folder: str) -> DataStreamWriter:
    """Like :func:`export_ingest_stream`, but read CSV files directly and number their lines in arrival order."""

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        last_id = version.progress.get(LAST_LINE_ID, 0)
        lines = assign_line_numbers(batch_df, last_id + 1)
        _ingest_lines(version, lines)
        version.progress[LAST_LINE_ID] = last_id + lines.count()

    return commit_each_batch(
        stream_text_files(store.spark, landing_folder),
        store,
        "csv_landing",
        process_batch,
    )


def supplier_on_time_stream(store: Store, po_changes: DataFrame) -> DataStreamWriter:
    """Maintain each supplier's order counts and on-time rate for the orders in the change feed.

    Each change retracts the order's previous contribution, so the counts reflect corrections and deletions.
    """

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        latest_changes, superseded = newer_changes(
            batch_df, version.read(FEED_ORDERS, if_absent=PO_CHANGES.ddl)
        )
        count_filter = "NOT is_deleted AND supplier_id IS NOT NULL"
        deltas = signed(
            latest_changes.filter(count_filter), superseded.filter(count_filter)
        )
        update_delivery_counts(
            version, SUPPLIER_ON_TIME, deltas, ["supplier_id"], SUPPLIER_COUNTERS
        )
        version.upsert(FEED_ORDERS, latest_changes, ["po_id"])

    return commit_each_batch(po_changes, store, SUPPLIER_ON_TIME, process_batch)


def delay_scoring_stream(
    store: Store,
    po_changes: DataFrame,
    model: BoostedModel,
    purchase_orders: DataFrame,
    parts: DataFrame,
    suppliers: DataFrame,
) -> DataStreamWriter:
    """Append a delay probability for every change that leaves an order open.

    Supplier history comes only from ``purchase_orders`` and is aggregated once, at stream startup.
    """
    history = materialize(aggregate_daily_history(purchase_orders))

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        changes = materialize(batch_df.distinct())
        if version.has(DELAY_SCORES):
            scored_ids = filter_by_keys(
                version.read(DELAY_SCORES).select("change_id"), changes, ["change_id"]
            )
            changes = changes.join(lookup(scored_ids), "change_id", "left_anti")
        inputs = open_order_features(
            changes,
            prune_history_for_orders(changes, history),
            parts,
            suppliers,
            "change_id",
        )
        scores = model.score(inputs, "delay_probability")
        scores = scores.select(
            "change_id", "po_id", "supplier_id", *RECORD, "delay_probability"
        )
        version.append(DELAY_SCORES, materialize(scores), ["change_id"])

    return commit_each_batch(
        po_changes.filter(f"{IS_OPEN} AND NOT is_deleted"),
        store,
        DELAY_SCORES,
        process_batch,
    )


def _ingest_lines(version: Version, lines: DataFrame) -> None:
    parsed = materialize(parse_export_lines(lines))
    line_columns = [*PURCHASE_ORDERS.columns, "file_name", "line_id"]
    orders = parsed.filter("po_id IS NOT NULL").selectExpr(
        *line_columns, "1L AS times_seen"
    )
    if version.has(EXPORTED_ORDERS):
        orders = orders.unionByName(
            filter_by_keys(version.read(EXPORTED_ORDERS), orders, ["po_id"])
        )
    latest = orders.groupBy("po_id").agg(
        F.max_by(F.struct(*line_columns), "line_id").alias("line"),
        F.sum("times_seen").alias("times_seen"),
    )
    version.upsert(EXPORTED_ORDERS, latest.select("line.*", "times_seen"), ["po_id"])
    version.append(MALFORMED_LINES, filter_malformed_lines(parsed))
