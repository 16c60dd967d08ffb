"""Exact medians are computed by sorting only the values near the median."""

import math
import re
import statistics

from stockwright.operators.checkpoints import materialize
from stockwright.operators.medians import exact_medians, value_counts
from tests.support import get_executed_plan, values
from tests.test_shuffle_sizes import count_shuffled_rows, stages_run


def test_values_far_from_median_are_not_shuffled(spark):
    counts_df = materialize(value_counts(spark.range(100_000), ["id"]))
    with stages_run(spark) as stages:
        assert values(exact_medians(counts_df)) == [("id", 49_999.5)]
    assert count_shuffled_rows(stages) < 20_000


def test_medians_handle_wide_gaps_and_extreme_values(spark):
    columns = {
        "apart": [-1e300, -5.0, 7e9, 1e300],
        "crowded": [i * 1e-9 for i in range(1_000)],
        "infinite": [-math.inf, 1.0, 2.0, math.inf, math.inf],
        "single": [3.0],
    }
    rows = [(name, value, 1) for name, column in columns.items() for value in column]
    rows += [
        ("undefined", 1.0, 2),
        ("undefined", 50.0, 1),
        ("undefined", math.nan, 2),
        ("empty", None, 4),
    ]
    counts_df = materialize(
        spark.createDataFrame(rows, "column_name string, value double, count long")
    )
    expected = {name: statistics.median(column) for name, column in columns.items()}
    assert dict(values(exact_medians(counts_df))) == expected | {"undefined": 50.0}


def test_value_counts_excludes_column_name_from_shuffle_key(spark):
    df = spark.range(3).selectExpr(
        "id > 0 AS late", "nullif(id, 0) AS quantity", "1.5 AS price"
    )
    counts_df = value_counts(df, ["quantity", "price"], by=["late"])
    assert values(counts_df, "column_name", "late", "value", "count") == [
        ("price", False, 1.5, 1),
        ("price", True, 1.5, 2),
        ("quantity", False, None, 1),
        ("quantity", True, 1.0, 1),
        ("quantity", True, 2.0, 1),
    ]
    (shuffle,) = re.findall("hashpartitioning.*", get_executed_plan(counts_df))
    assert "column_name" not in shuffle
