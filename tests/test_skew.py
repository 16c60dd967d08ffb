"""Salted joins return the same rows as unsalted joins and spread hot keys across tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwright.operators.joins import BROADCAST_LIMIT_SETTING, materialize_with_size
from stockwright.operators.skew import SkewedFrame


@pytest.fixture
def shuffles_only(settings):
    """Disable broadcast joins and adaptive query execution."""
    settings(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )


@pytest.fixture
def rows(spark):
    """Return the skewed left side, split evenly between duplicate rows with key 7, null keys and unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 2400, numPartitions=16).selectExpr("id % 3 AS kind", key_expr)


@pytest.fixture
def side(spark):
    """Return the right side: two rows per key below 600, with a narrower join key type than the left side."""
    return spark.range(0, 1200, numPartitions=2).selectExpr(
        "int(id div 2) AS key", "id AS value"
    )


def test_salted_joins_match_unsalted_joins(shuffles_only, rows, side):
    skewed = SkewedFrame(rows, "key")
    sized_side = materialize_with_size(side)
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted_df = skewed.join(sized_side, how)
        expected_df = rows.join(F.broadcast(side), "key", how)
        assert salted_df.columns == expected_df.columns
        assert Counter(salted_df.collect()) == Counter(expected_df.collect())


def test_hot_and_null_keys_are_spread_across_partitions(shuffles_only, rows, side):
    skewed = SkewedFrame(rows, "key")
    joined_df = skewed.join(materialize_with_size(side.filter("value % 2 = 0")), "left")
    partition_assignments = joined_df.select(
        "kind", F.spark_partition_id().alias("task"), "value"
    ).collect()
    assert skewed.hot_keys.count() == 2
    assert (
        max(Counter((row.kind, row.task) for row in partition_assignments).values())
        <= 300
    )


def test_small_side_is_broadcast_without_hot_key_detection(rows, side):
    skewed = SkewedFrame(rows, "key")
    assert skewed.join(materialize_with_size(side), "left_semi").count() == 1000
    assert "hot_keys" not in vars(skewed)


def test_empty_left_side_returns_empty_result(shuffles_only, rows, side):
    assert (
        SkewedFrame(rows.filter("kind > 5"), "key")
        .join(materialize_with_size(side), "left")
        .isEmpty()
    )


def test_rejects_joins_that_keep_unmatched_right_rows(rows, side):
    with pytest.raises(ValueError, match="full"):
        SkewedFrame(rows, "key").join(materialize_with_size(side), "full")
