"""Reporting views and parameterized SQL queries over them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stockwright.analytics.inventory import SUMMARY_SQL
from stockwright.analytics.suppliers import (
    DELIVERY_RECORD_SQL,
    MONTHLY_DELIVERY_SQL,
    PERFORMANCE_SQL,
)
from stockwright.sources.extracts import refresh_tables
from stockwright.sources.schemas import EXTRACTS

VIEWS = {
    "supplier_performance": PERFORMANCE_SQL.format(
        delivery_record=f"({DELIVERY_RECORD_SQL})"
    ),
    "monthly_supplier_delivery": MONTHLY_DELIVERY_SQL,
    "inventory_summary": SUMMARY_SQL,
}


def register_views(spark: SparkSession) -> None:
    """Create or replace the three temporary views over the tables registered under their standard names.

    Views are stored as SQL text, so they reflect the table contents at query time.
    """
    table_names = {table.name: table.name for table in EXTRACTS}
    for view, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query.format(**table_names)}"
        )


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Refresh the registered tables and run a SQL query. ``:name`` markers are bound as values, never interpolated."""
    refresh_tables(spark)
    return spark.sql(query, args=dict(parameters or {}))
