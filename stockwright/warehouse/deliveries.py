"""Append a CSV delivery of purchase orders to the loaded tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup
from stockwright.session import run_in_parallel
from stockwright.sources.export_lines import MALFORMED, parse_export_lines
from stockwright.sources.schemas import MASTER_TABLES, PO_EXPORT_LINES, PURCHASE_ORDERS
from stockwright.sources.store import Store, Version
from stockwright.warehouse.load import quarantine_of
from stockwright.warehouse.orders import append_orders
from stockwright.warehouse.screening import DUPLICATE, INVALID, ORPHAN, with_rejection

APPENDED = "appended"
OUTCOMES = (MALFORMED, INVALID, ORPHAN, DUPLICATE, APPENDED)
AUDIT_TABLE = "delivery_audit"
SEEN_TABLE = "delivery_lines_seen"
LINE_KEY = ["file_name", "line_id"]


def append_delivery(
    store: Store, po_export_lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Append valid new orders, quarantine rejected lines, and return outcome counts per file.

    Existing orders are never updated. If an order has several valid lines, the first is kept. Reruns skip
    stored orders and previously processed lines, so neither is duplicated.
    """
    with store.commit() as version:
        classified = materialize(
            classify_lines(version, parse_export_lines(po_export_lines, strict))
        )
        outcome = F.col("outcome")
        counts = [
            F.count_if(outcome == name).alias(f"{name}_lines") for name in OUTCOMES
        ]
        audit = classified.groupBy("file_name").agg(
            F.count("*").alias("lines_read"), *counts
        )
        seen_lines = version.read(SEEN_TABLE, if_absent=PO_EXPORT_LINES.ddl)
        new_lines = classified.join(seen_lines, LINE_KEY, "left_anti")
        rejected = new_lines.filter(outcome != APPENDED).select(
            *PO_EXPORT_LINES.columns, "outcome"
        )
        run_in_parallel(
            store.spark,
            [
                partial(
                    append_orders,
                    version,
                    classified.filter(outcome == APPENDED).select(
                        PURCHASE_ORDERS.columns
                    ),
                ),
                partial(version.append, quarantine_of(PO_EXPORT_LINES), rejected),
                partial(version.append, SEEN_TABLE, new_lines.select(LINE_KEY)),
                partial(
                    version.append,
                    AUDIT_TABLE,
                    audit.withColumn("loaded_at", F.current_timestamp()),
                ),
            ],
        )
    return audit


def classify_lines(version: Version, parsed: DataFrame) -> DataFrame:
    """Add an ``outcome`` column to the parsed lines: malformed, invalid, orphan, duplicate or appended."""
    master_ids = {
        table.name: version.read(table.name).select(*table.key)
        for table in MASTER_TABLES
    }
    existing_orders = version.read(PURCHASE_ORDERS.name)
    validated = materialize(
        with_rejection(
            materialize(parsed), PURCHASE_ORDERS, master_ids, existing_orders
        )
    )
    duplicate_keys = (
        validated.filter("rejection IS NULL")
        .groupBy("po_id")
        .agg(F.min("line_id").alias("first_line"), F.count("*").alias("lines"))
        .filter("lines > 1")
    )
    outcome = (
        F.when(F.col("parse_status") == MALFORMED, MALFORMED)
        .when(F.col("rejection").isNotNull(), F.col("rejection"))
        .when(F.col("line_id") > F.col("first_line"), DUPLICATE)
        .otherwise(APPENDED)
    )
    return validated.join(lookup(duplicate_keys), "po_id", "left").select(
        *parsed.columns, outcome.alias("outcome")
    )
