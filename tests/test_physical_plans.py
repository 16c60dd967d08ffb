"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from stockwright.analytics.views import register_views
from stockwright.plans.catalog import named_queries
from stockwright.sources.extracts import register_tables
from tests.support import get_executed_plan


@pytest.fixture
def plan(spark, tiny_folder, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_executed_plan(named_queries()[name](spark, tiny_folder))


@pytest.mark.parametrize(
    "name",
    [
        "executive_kpis",
        "reporting_views_publish",
        "projected_stock_position",
        "stock_ledger_roll_forward",
        "delay_serving_features",
        "stockout_training_features",
        "threshold_sweep",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InPandas", plan(name))


def test_filters_and_projections_are_pushed_down(plan):
    (scan,) = re.findall("FileScan.*", plan("monthly_supplier_delivery"))
    assert "EqualTo(status,delivered)" in scan and "unit_price" not in scan


def test_supplier_history_is_partitioned_by_slice_and_scans_orders_once(plan):
    plan_text = plan("delay_training_features")
    assert re.search(
        r"windowspecdefinition\(supplier_id#\d+, _slice#\d+, order_date", plan_text
    )
    assert len(re.findall(r"FileScan parquet \[po_id", plan_text)) == 1


def test_per_region_limit_is_applied_before_shuffle(plan):
    assert re.search("WindowGroupLimit.*Partial", plan("supplier_register_by_region"))


def test_rule_checks_shuffle_only_aggregates(plan):
    assert "hashpartitioning" not in plan("schema_rule_violations")


def test_scorecard_view_scans_orders_once(spark, tiny_folder):
    session = spark.newSession()
    register_tables(session, tiny_folder)
    register_views(session)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[po_id",
                get_executed_plan(session.table("supplier_performance")),
            )
        )
        == 1
    )
