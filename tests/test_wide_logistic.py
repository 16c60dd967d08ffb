"""A high-cardinality baseline converges to the reference optimum without collecting every level's gradient."""

import numpy as np
import pytest

from stockwright.ml import wide_logistic
from stockwright.ml.baseline import BaselineModel
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING
from stockwright.operators.totals import total_on_executors
from tests.exact import fit_reference_logistic
from tests.test_boosting import random_orders


@pytest.mark.parametrize("block_rows", [100, 10_000])
def test_only_parts_exceeding_block_size_have_a_shared_coefficient(
    spark, settings, monkeypatch, block_rows
):
    data, collected_totals = random_orders(spark), []

    def record_totals(partials, combine):
        collected_totals.append(total_on_executors(partials, combine))
        return collected_totals[-1]

    settings({BROADCAST_LIMIT_SETTING: "0"})
    monkeypatch.setattr(wide_logistic, "total_on_executors", record_totals)
    monkeypatch.setattr(wide_logistic, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(wide_logistic, "MAX_ROWS_PER_TASK", 800)
    scored = BaselineModel.fit(data).score(data.test).toPandas()
    train = data.train.toPandas()
    assert (
        np.abs(
            scored.probability - fit_reference_logistic(data.task, train)(scored)
        ).max()
        < 1e-4
    )
    num_shared = (
        1
        + len(data.task.numeric)
        + train.category.nunique()
        + sum(train.part_id.value_counts() > block_rows)
    )
    assert {len(totals[1]) for totals in collected_totals} == {num_shared}


def test_round_robin_block_assignment_balances_partitions(spark):
    skewed_df = spark.range(0, 3_000, 1, 3).union(spark.range(3_000, 3_060, 1, 6))
    examples_df = skewed_df.selectExpr(
        "id % 2 AS label", "1D AS weight", "id + 1 AS part_id"
    )
    blocks = wide_logistic._blocks(examples_df, 0, "part_id", np.array([-1]), tasks=3)
    assert (
        blocks.map(lambda block: len(block[0])).glom().map(sum).collect() == [1_020] * 3
    )
