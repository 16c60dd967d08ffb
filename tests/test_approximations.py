"""Test that approximate results are within their documented error bounds of the exact values."""

import numpy as np
import pytest

from stockwright.plans import evaluation, model_inputs, purchasing
from stockwright.plans.plain_sql import expand_includes
from tests.exact import average_precision, roc_auc
from tests.support import day, run_duckdb, write_folder


@pytest.fixture(params=["small_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, rank_error):
    values = np.array(values, dtype=float)
    assert estimate in values
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_supplier_quantiles(spark, folder):
    query = """
        WITH ${deliveries}
        SELECT supplier_id, list(delay_days) AS delay_days, list(actual_delivery_date - order_date) AS lead_time_days
        FROM deliveries WHERE supplier_id IS NOT NULL GROUP BY 1
    """
    exact = {
        row["supplier_id"]: row
        for row in run_duckdb(folder, expand_includes(query)).to_pylist()
    }
    rows = purchasing.approx_supplier_delay_quantiles(spark, folder).collect()
    assert len(rows) == 2 * len(exact)
    for row in rows:
        days = exact[row.supplier_id][row.measure]
        assert row.order_count == len(days)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, days, quantile, 0.01)


def test_sourcing_counts(spark, folder):
    query = """
        SELECT DISTINCT region, date_trunc('month', order_date)::DATE AS month, count(*) OVER alone,
               count(DISTINCT supplier_id) OVER alone, count(DISTINCT part_id) OVER alone,
               count(DISTINCT supplier_id) OVER so_far, count(DISTINCT part_id) OVER so_far
        FROM (SELECT DISTINCT * FROM purchase_orders) JOIN suppliers USING (supplier_id)
        WHERE region IS NOT NULL
        WINDOW alone AS (PARTITION BY region, year(order_date), month(order_date)),
               so_far AS (PARTITION BY region, year(order_date) ORDER BY month(order_date))
    """
    exact = sorted(tuple(row.values()) for row in run_duckdb(folder, query).to_pylist())
    for actual, expected in zip(
        sorted(purchasing.approx_monthly_sourcing_counts(spark, folder).collect()),
        exact,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_training_statistics(spark, folder):
    queries = [
        "SELECT consumed_quantity, received_quantity, stock_date - DATE '1970-01-01' AS stock_date"
        " FROM (SELECT DISTINCT * FROM inventory)",
        "SELECT quantity, unit_price, order_date - DATE '1970-01-01' AS order_date"
        " FROM (SELECT DISTINCT * FROM purchase_orders) WHERE status = 'delivered' AND supplier_id IS NOT NULL",
    ]
    exact = {
        name: column
        for sql in queries
        for name, column in run_duckdb(folder, sql).to_pydict().items()
    }
    rows = model_inputs.approx_training_statistics(spark, folder).collect()
    assert sorted(row.column_name for row in rows) == sorted(exact)
    for row in rows:
        values = [value for value in exact[row.column_name] if value is not None]
        assert (row.value_count, row.quantile) == (
            len(values),
            0.8 if "date" in row.column_name else 0.5,
        )
        assert_near_quantile(row.estimate, values, row.quantile, 0.001)


def test_score_areas(spark, folder):
    query = "WITH ${rule_of_thumb_scores} SELECT *, unnest(['all', strftime(day, '%Y-%m')]) AS period FROM scores"
    grouped_scores = (
        run_duckdb(folder, expand_includes(query))
        .to_pandas()
        .groupby(["task", "period"])
    )
    rows = evaluation.approx_score_areas(spark, folder).collect()
    assert len(rows) == len(grouped_scores)
    for row in rows:
        scores_df = grouped_scores.get_group((row.task, row.period))
        assert (row.row_count, row.positives) == (len(scores_df), scores_df.label.sum())
        assert row.roc_auc == pytest.approx(
            roc_auc(scores_df.label, scores_df.score), abs=0.005
        )
        assert row.pr_auc == pytest.approx(
            average_precision(scores_df.label, scores_df.score), abs=0.01
        )


def test_score_areas_within_tolerance_for_clustered_scores(spark, tmp_path):
    safety_stock = 10_000_000
    inventory_rows = [
        {
            "stock_date": day(offset),
            "closing_stock": safety_stock + abs(offset % 80 - 40) - 2,
        }
        for offset in range(400)
    ]
    folder = write_folder(
        tmp_path,
        {"parts": [{"safety_stock": safety_stock}], "inventory": inventory_rows},
    )
    test_score_areas(spark, folder)
