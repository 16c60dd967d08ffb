"""Test that batch scoring returns the same probabilities as row-by-row scoring in Spark ML."""

import math

import pytest
from pyspark.sql import functions as F

from stockwright.ml.bulk_scores import tree_probability
from tests.support import values
from tests.test_boosting import fit


def test_routes_threshold_left_and_nan_right_and_supports_single_leaf_trees(spark):
    left_leaf, right_leaf, root_leaf = (
        {"left": -1, "right": -1, "prediction": value} for value in (-1.0, 1.0, 0.25)
    )
    nodes = {
        (0, 0): {"left": 1, "right": 2, "feature": 0, "threshold": 2.0},
        (0, 1): left_leaf,
        (0, 2): right_leaf,
        (1, 0): root_leaf,
    }
    input_df = spark.range(1).select(
        F.explode(F.lit([-math.inf, 2.0, math.nextafter(2.0, 3.0), math.inf, math.nan]))
    )
    scored_rows = input_df.select(
        tree_probability(nodes, [0.5, 1.0], F.array("col"))
    ).collect()
    assert [math.log(prob / (1 - prob)) for (prob,) in scored_rows] == pytest.approx(
        [-0.5] * 2 + [1.5] * 3
    )
