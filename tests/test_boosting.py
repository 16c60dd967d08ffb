"""Test that gradient boosting takes one pass per tree and fits the correct trees for the training data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stockwright.ml import boosting
from stockwright.ml.boosted import BoostedModel
from stockwright.ml.preparation import TrainingData
from stockwright.ml.tasks import DELAY, BoostingConfig
from stockwright.operators.checkpoints import materialize
from tests.support import day

TREES = 12


def random_orders(spark, count=2_000):
    """Build training data from synthetic orders whose delay label depends on quantity, category and part."""
    rng = np.random.default_rng(1)
    quantity = rng.normal(size=count)
    category = rng.integers(3, size=count)
    part = rng.zipf(1.3, count) % 300
    columns = {
        "po_id": np.arange(count),
        "order_date": [day(1 + i % 50) for i in range(count)],
        "quantity": quantity,
        "month": rng.integers(1, 13, count),
        "part_id": part.astype(str),
        "category": category.astype(str),
        "delay_flag": (
            quantity + (category == 1) + part % 2 + rng.logistic(size=count) > 2
        ).astype(np.int32),
    }
    feature_columns = {
        "numeric": ("quantity", "month"),
        "categorical": ("part_id", "category"),
    }
    task = replace(
        DELAY, tables=("rows",), features=lambda rows: rows, **feature_columns
    )
    return TrainingData.prepare(
        task, {"rows": spark.createDataFrame(pa.table(columns))}
    )


@pytest.fixture(scope="module")
def data(spark):
    return random_orders(spark)


def fit(data, **overrides):
    return BoostedModel.fit(
        replace(
            data,
            task=replace(
                data.task, boosting=BoostingConfig(**{"trees": TREES} | overrides)
            ),
        )
    )


def test_fit_runs_one_job_per_tree_not_per_level(spark, data):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        model = fit(data, trees=30)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        model.trees.getNumTrees == 30
        and max(tree.depth for tree in model.trees.trees) == 5
    )
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 2 * 30
    )


def test_leaf_values_equal_mean_residual_after_previous_trees(data, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", boosting.TREES_PER_REWRITE)
    train_df = data.train.selectExpr(
        "delay_flag", "quantity", "double(month)", "int(category)"
    )
    config = BoostingConfig(trees=TREES, row_share=1.0)
    trees = boosting.grow_trees(train_df, [2], data.split.train_rows, 3.0, config)
    label, quantity, month, category = train_df.toPandas().to_numpy().T
    features = np.column_stack([quantity, month, category == 1, category == 2])
    sign = 2 * label - 1
    margins = 0
    for tree in trees:
        node_ids = np.zeros(len(label), int)
        for level in tree.levels:
            splits = zip(
                features, (level[node_id] for node_id in node_ids), strict=True
            )
            node_ids = 2 * node_ids + [
                bool(split and row[split.feature] > split.threshold)
                for row, split in splits
            ]
        residuals = 4 * sign / (1 + np.exp(2 * sign * margins))
        for leaf_id in set(node_ids):
            mean = np.average(
                residuals[node_ids == leaf_id],
                weights=1 + 2 * label[node_ids == leaf_id],
            )
            assert tree.values[leaf_id] / tree.weight == pytest.approx(mean, abs=1e-5)
            assert (
                tree.leaves[0, leaf_id]
                == sum(node_ids == leaf_id)
                >= config.min_leaf_rows
            )
        margins = margins + tree.values[node_ids]
    assert len(trees) == TREES and trees[0].levels[0][0].feature == 0


def test_row_subsampling_is_independent_of_task_count(data, monkeypatch):
    data = replace(data, train=materialize(data.train.repartition(4, "po_id")))
    single_task_model = fit(data)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 300)
    assert (
        fit(data).score(data.test).collect()
        == single_task_model.score(data.test).collect()
    )
    train_df = data.train.select("delay_flag", "quantity")
    trees = boosting.grow_trees(
        train_df, [], data.split.train_rows, 1.0, BoostingConfig(trees=3)
    )
    sample_fractions = {tree.leaves[0].sum() / data.split.train_rows for tree in trees}
    assert list(sample_fractions) == pytest.approx([0.85] * 3, abs=0.03)


def test_rows_are_balanced_when_partition_count_is_not_a_multiple_of_task_count(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting.histograms, "BLOCK_ROWS", 100)
    train_df = spark.range(0, 2_400, 1, 4).selectExpr(
        "int(id % 3 = 0) AS label", "double(id) AS quantity"
    )
    blocks = boosting._build_binned_blocks(
        train_df, [np.array([1_000.5])], 2, tasks=3, seed=1
    )
    assert (
        blocks.map(lambda block: len(block[3])).glom().map(sum).collect() == [800] * 3
    )


def test_blocks_are_not_pinned_to_executors_after_checkpoint(spark, data, monkeypatch):
    train_df = data.train.select("delay_flag", "quantity")
    original_total = boosting.total_on_executors
    cache_states = []
    expected_trees = boosting.grow_trees(
        train_df, [], data.split.train_rows, 1.0, BoostingConfig(trees=TREES)
    )
    baseline_rdd_id = spark.sparkContext.emptyRDD().id()

    def total_spy(values, add):
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        cache_states.append(
            any(
                rdd_info.id() > baseline_rdd_id
                for rdd_info in context.getRDDStorageInfo()
            )
        )
        return original_total(values, add)

    monkeypatch.setattr(boosting, "total_on_executors", total_spy)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", boosting.TREES_PER_REWRITE)
    trees = boosting.grow_trees(
        train_df, [], data.split.train_rows, 1.0, BoostingConfig(trees=TREES)
    )
    assert [step for step, is_cached in enumerate(cache_states) if not is_cached] == [
        0,
        10,
        15,
    ]
    assert all(
        np.array_equal(actual.leaves, expected.leaves)
        for actual, expected in zip(trees, expected_trees, strict=True)
    )
