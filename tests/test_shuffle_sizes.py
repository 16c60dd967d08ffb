"""Tests for shuffle volume and rows per task in the order feed and the cost roll-up."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from stockwright.analytics import bom
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING, filter_by_keys
from stockwright.plans import loading
from tests.support import values, write_folder

ROWS = 20_000
# The limit is too low to broadcast 200 keys, but high enough for their bitmap.
LOW_BROADCAST_LIMIT_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of the stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.fixture
def amounts(spark):
    return spark.range(ROWS).selectExpr(
        "nullif(string(id), '7') AS key", "id AS amount"
    )


def test_large_upsert_does_not_shuffle_unchanged_rows(spark, store, settings, amounts):
    with store.commit() as version:
        version.replace("table", amounts, ["key"])
    settings(LOW_BROADCAST_LIMIT_SETTINGS)
    changes_df = spark.range(0, ROWS + 200, 100).selectExpr(
        "string(id) AS key", "-id AS amount"
    )
    with stages_run(spark) as stages, store.commit() as version:
        version.upsert("table", changes_df, ["key"], delete_where=F.col("amount") == 0)
    expected = [i for i in range(ROWS) if i % 100] + [
        -i for i in range(100, ROWS + 200, 100)
    ]
    assert values(store.read("table"), "amount") == sorted(expected)
    assert 0 < count_shuffled_rows(stages) < ROWS / 2


def test_filter_by_many_keys_shuffles_few_unmatched_rows(spark, settings, amounts):
    settings(LOW_BROADCAST_LIMIT_SETTINGS)
    with stages_run(spark) as stages:
        matched = values(
            filter_by_keys(amounts, amounts.filter("amount % 100 = 0"), ["key"]),
            "amount",
        )
    assert matched == list(range(0, ROWS, 100))
    assert 0 < count_shuffled_rows(stages) < ROWS / 4
    int_keys_df = spark.range(3).selectExpr("int(id) AS amount")
    assert values(filter_by_keys(amounts, int_keys_df, ["amount"]), "amount") == [
        0,
        1,
        2,
    ]


def test_orders_are_deduplicated_and_sorted_in_one_shuffle(spark, tmp_path):
    folder = write_folder(
        tmp_path, {"purchase_orders": [{"po_id": f"O{i % 900}"} for i in range(1_000)]}
    )
    with stages_run(spark) as stages:
        stored_df = loading.purchase_order_upsert(spark, folder)
    assert stored_df.count() == 900 and count_shuffled_rows(stages) < 1_100


def test_cost_subtotal_partitions_scale_with_path_count(spark, table, monkeypatch):
    monkeypatch.setattr(bom, "MAX_BUNDLES_PER_TASK", 10)
    part_ids = [f"C{i}" for i in range(300)]
    edges = table(
        "bom",
        *[{"parent_part_id": "A", "child_part_id": part_id} for part_id in part_ids],
    )
    parts = table(
        "parts",
        {"part_id": "A", "part_type": "assembly"},
        *[{"part_id": part_id} for part_id in part_ids],
    )
    composition_df = bom.cost_composition(edges, parts)
    with stages_run(spark) as stages:
        assert values(composition_df, "depth", "path_count") == [
            (depth, 300) for depth in range(4)
        ]
    assert any(
        stage.numTasks() == 30 and stage.shuffleReadRecords() == 300 for stage in stages
    )
