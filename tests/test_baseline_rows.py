"""Test that the baseline keeps per-part coefficients on the executors for large datasets, even with few parts."""

import numpy as np

from stockwright.ml import baseline
from tests.exact import fit_reference_logistic
from tests.test_boosting import random_orders


def test_large_dataset_fit_converges_without_collecting_all_coefficients(
    spark, monkeypatch
):
    data = random_orders(spark)
    monkeypatch.setattr(baseline, "MAX_SPARK_ML_ROWS", data.split.train_rows - 1)
    monkeypatch.delattr(baseline, "fit_logistic")
    scored_pdf = baseline.BaselineModel.fit(data).score(data.test).toPandas()
    assert (
        np.abs(
            scored_pdf.probability
            - fit_reference_logistic(data.task, data.train.toPandas())(scored_pdf)
        ).max()
        < 1e-4
    )
