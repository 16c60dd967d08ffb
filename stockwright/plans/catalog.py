"""Discover the named queries and define the display order of their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.plans import (
    checks,
    dashboard,
    evaluation,
    loading,
    model_inputs,
    models,
    products,
    purchasing,
    refreshes,
    stock,
    streams,
)

QUERY_MODULES = (
    dashboard,
    purchasing,
    stock,
    products,
    checks,
    loading,
    model_inputs,
    models,
    evaluation,
    streams,
    refreshes,
)

# Queries return unordered rows to avoid sorting large results. A minus sign means descending.
DISPLAY_ORDER = {
    "supplier_performance": ["-on_time_rate_pct", "-total_orders", "supplier_id"],
    "monthly_supplier_delivery": ["month", "supplier_id"],
    "supplier_register_by_region": [
        "scope",
        "if(scope = 'all', NULL, region)",
        "list_rank",
    ],
    "top_supplier_trend": ["month", "list_rank"],
    "inventory_summary": ["-stockout_days", "-safety_stock_days", "part_id"],
    "bom_tree": ["level", "part_id", "dependency_path"],
    "open_order_delay_scores": ["-delay_probability", "po_id"],
    "stockout_risk_scores": ["-risk_probability", "part_id"],
}


def sort_for_display(query_name: str, df: DataFrame) -> DataFrame:
    """Sort a query's result by its ``DISPLAY_ORDER`` entry, defaulting to all columns from left to right."""
    return df.orderBy(*map(F.expr, DISPLAY_ORDER.get(query_name, df.columns)))


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
