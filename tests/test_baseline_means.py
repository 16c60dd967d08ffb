"""Test that the baseline model derives its training feature means from category counts."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stockwright.ml import preparation
from stockwright.ml.baseline import BaselineModel
from tests.test_boosting import random_orders


def test_fit_uses_one_lookup_per_categorical_feature_and_centers_contributions(
    spark, monkeypatch
):
    base_data = random_orders(spark)
    columns_with_nulls = {
        name: F.expr(f"if(po_id % 7 = 0, NULL, {name})")
        for name in ("quantity", "part_id")
    }
    orders_df = base_data.train.withColumns(
        columns_with_nulls | {"supplier_id": F.lit(None).cast("string")}
    )
    task = replace(base_data.task, categorical=("supplier_id", "part_id", "category"))
    data = preparation.TrainingData.prepare(task, {"rows": orders_df})
    lookup_spy = Mock(wraps=preparation.lookup)
    monkeypatch.setattr(preparation, "lookup", lookup_spy)
    model = BaselineModel.fit(data)
    assert lookup_spy.call_count == len(task.categorical)
    means = dict(
        model.contributions(data.train).groupBy("feature").avg("contribution").collect()
    )
    assert means == pytest.approx(
        dict.fromkeys([*task.numeric, *task.categorical], 0), abs=1e-9
    )
