"""Streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockwright.cli import main
from stockwright.ml import delay_features, registry
from stockwright.ml.tasks import TASKS
from stockwright.plans import streams
from stockwright.plans.plain_sql import load_sql
from stockwright.sources import files
from stockwright.sources.extracts import read_tables, stream_table
from stockwright.streaming import orders, stock
from stockwright.streaming.sink import run_available_now
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    instant,
    run_duckdb,
    values,
    write_folder,
)


@pytest.fixture
def stormy_run(spark, tmp_path, monkeypatch):
    """Stream shuffled rows from three files, injecting one failure just after a commit and one just before."""

    def run(query, source_table):
        landing_dir = tmp_path / "landing"
        tables = make_edge_case_tables()
        original_publish = files.publish_json
        rows = tables.pop(source_table)
        random.Random(8).shuffle(rows)
        (landing_dir / f"{source_table}.parquet").mkdir(parents=True)
        for name, static_rows in tables.items():
            pq.write_table(
                make_arrow_table(name, static_rows), landing_dir / f"{name}.parquet"
            )

        def run_stream():
            return query(spark, str(landing_dir), str(tmp_path / "store"))

        def fail_before_commit(*args):
            raise InterruptedError

        def fail_after_commit(*args):
            original_publish(*args)
            raise InterruptedError

        for i, failing_publish in enumerate(
            [None, fail_after_commit, fail_before_commit]
        ):
            pq.write_table(
                make_arrow_table(source_table, rows[i::3]),
                landing_dir / f"{source_table}.parquet" / f"{i}.parquet",
            )
            if failing_publish:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(files, "publish_json", failing_publish)
                    run_stream()
            result_df = run_stream()
        return result_df.toArrow()

    return run


@pytest.mark.parametrize(
    ("query", "feed"),
    [
        (streams.stream_po_export_ingest, "po_export_lines"),
        (streams.stream_supplier_on_time, "po_changes"),
        (streams.stream_inventory_summary, "inventory"),
        (streams.stream_daily_stock_movements, "stock_movements"),
        (streams.stream_safety_stock_alerts, "stock_movements"),
    ],
)
def test_stream_result_matches_reference_sql(stormy_run, awkward_folder, query, feed):
    expected = run_duckdb(awkward_folder, load_sql(query.__name__))
    assert len(expected) > 5
    assert_same_table(stormy_run(query, feed), expected)


def test_deduplicates_movements_without_stateful_operators(spark, store, tmp_path):
    feed = stream_table(
        spark,
        write_folder(tmp_path / "feed", {"stock_movements": [{}] * 50_000}),
        "stock_movements",
    )
    query = stock.daily_movements_stream(store, feed).trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        query.recentProgress[0].stateOperators == []
        and store.read(stock.SEEN_MOVEMENTS).count() == 1
    )
    assert values(store.read(stock.DAILY_MOVEMENTS), "movement_count") == [1]


def test_late_receipt_retracts_alert_and_newer_inventory_is_ignored(
    spark, store, table, tmp_path
):
    (tmp_path / "stock_movements.parquet").mkdir()

    def get_alerts_after(movement, closing_stock):
        file = (
            tmp_path / "stock_movements.parquet" / f"{movement['movement_id']}.parquet"
        )
        pq.write_table(make_arrow_table("stock_movements", [movement]), file)
        feed = stream_table(spark, str(tmp_path), "stock_movements")
        inventory_df = table("inventory", {"closing_stock": closing_stock})
        run_available_now(
            stock.safety_stock_alert_stream(
                store, feed, inventory_df, table("parts", {})
            )
        )
        return values(
            store.read(stock.ALERTS), "movement_id", "stock_before", "stock_after"
        )

    receipt = {
        "movement_id": 2,
        "moved_at": instant(4),
        "quantity": 3,
        "movement_type": "receipt",
    }
    assert get_alerts_after(
        {"movement_id": 1, "moved_at": instant(5), "quantity": 2}, closing_stock=12
    ) == [(1, 12, 10)]
    assert get_alerts_after(receipt, closing_stock=12) == []
    assert get_alerts_after(
        {"movement_id": 3, "moved_at": instant(3), "quantity": 50}, closing_stock=999
    ) == [(3, 12, 0)]


def test_csv_line_ids_are_sequential_across_splits_and_runs(store, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "landing").mkdir()

    def ingest_csv(file_name, *lines):
        (tmp_path / "landing" / file_name).write_text(
            "\n".join(["header", *lines]) + "\n"
        )
        main(["ingest", f"--landing={tmp_path / 'landing'}", f"--store={store.root}"])

    ingest_csv(
        "z.csv",
        *(f"O{i % 2},S1,P1,2026-01-01,2026-01-02,,{i},1,open" for i in range(100)),
    )
    ingest_csv(
        "a.csv", "", "made-up damage", "O0,S1,P1,2026-01-01,2026-01-02,,777,1,open"
    )
    assert values(
        store.read(orders.EXPORTED_ORDERS),
        "po_id",
        "quantity",
        "file_name",
        "line_id",
        "times_seen",
    ) == [
        ("O0", 777, "a.csv", 105, 51),
        ("O1", 99, "z.csv", 101, 50),
    ]
    assert values(store.read(orders.MALFORMED_LINES)) == [
        (104, "a.csv", 3, "made-up damage")
    ]


def test_streamed_scores_equal_batch_scores(
    spark, stormy_run, awkward_folder, tmp_path, settings, few_trees
):
    settings({registry.MODEL_FOLDER_SETTING: str(tmp_path / "models")})
    model = registry.saved_model(spark, TASKS["delay"], awkward_folder)
    changes, history, parts, suppliers = read_tables(
        spark, awkward_folder, "po_changes", "purchase_orders", "parts", "suppliers"
    ).values()
    # Treat the changes as open orders keyed by change_id so they can go through the batch feature pipeline.
    open_orders = changes.filter("status = 'open' AND NOT is_deleted").withColumn(
        "po_id", changes.change_id.cast("string")
    )
    all_orders = history.filter("status <> 'open'").unionByName(
        open_orders.select(history.columns)
    )
    batch_scores = model.score(
        delay_features.serving_features(all_orders, parts, suppliers),
        "delay_probability",
    )
    expected = batch_scores.selectExpr(
        "bigint(po_id) AS change_id",
        "supplier_id",
        *delay_features.RECORD,
        "delay_probability",
    )
    streamed_scores = stormy_run(streams.stream_delay_scoring, "po_changes")
    assert len(streamed_scores) > 5
    assert_same_table(streamed_scores.drop_columns("po_id"), expected.toArrow())
