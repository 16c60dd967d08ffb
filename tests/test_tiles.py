"""Tiled many-to-many joins return the same rows as a regular join while avoiding task skew."""

import pytest
from pyspark.sql import functions as F
from stockwright.operators.checkpoints import materialize
from stockwright.operators.tiles import BLOCK_ROWS_SETTING, tiled_join
from stockwright.sources.records import records_to_dataframe
from tests.support import values


@pytest.fixture
def side(spark):
    return lambda id_col, keys: records_to_dataframe(
        spark, list(enumerate(keys)), f"{id_col} int, owner string"
    )


@pytest.mark.parametrize(
    ("left_keys", "right_keys"),
    [
        (
            ["both"] * 30 + ["left"] * 20 + ["right", "alone", None],
            ["both"] * 25 + ["right"] * 20 + ["left", None],
        ),
        (["a", "b", "b"], ["b", "c"]),
        (["a"] * 20, []),
    ],
)
def test_emits_each_matching_pair_exactly_once(side, settings, left_keys, right_keys):
    settings({BLOCK_ROWS_SETTING: "7"})
    expected = [
        (a, b)
        for a, key in enumerate(left_keys)
        for b, other in enumerate(right_keys)
        if key and key == other
    ]
    assert (
        values(
            tiled_join(side("a", left_keys), side("b", right_keys), "owner"), "a", "b"
        )
        == expected
    )


def test_hot_key_output_is_distributed_across_partitions(side, settings):
    settings({BLOCK_ROWS_SETTING: "20"})
    joined_df = materialize(
        tiled_join(side("a", ["hot"] * 400), side("b", ["hot"] * 400), "owner")
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 400 * 400
        and max(partition_sizes) < sum(partition_sizes) / 5
    )
