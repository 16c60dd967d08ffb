"""Test evaluation metrics against reference implementations."""

import random

import pytest

from stockwright.ml import metrics
from stockwright.sources.records import records_to_dataframe
from tests.exact import average_precision, roc_auc
from tests.support import values


def make_scores(spark, **cases):
    rows = [(name, *pair) for name, pairs in cases.items() for pair in pairs]
    return records_to_dataframe(spark, rows, "name string, label int, score double")


def test_roc_auc_and_pr_auc_match_reference(spark):
    rng = random.Random(6)
    scores = [
        rng.choice([0.0, 0.5, round(rng.random(), 2), rng.random()])
        for _ in range(2000)
    ]
    cases = {
        "perfect": [(0, 0.05), (0, 0.3), (1, 0.6), (1, 1.0)],
        "all tied": [(0, 0.5), (1, 0.5), (1, 0.5)],
        "only negatives": [(0, 0.2), (0, 0.9)],
        "only positives": [(1, 0.2)],
        "noisy": [(int(rng.random() < score), score) for score in scores],
    }
    rows = metrics.binary_metrics(make_scores(spark, **cases), ["name"]).collect()
    assert len(rows) == len(cases)
    for row in rows:
        labels, scores = zip(*cases[row.name], strict=True)
        assert (row.roc_auc, row.pr_auc) == pytest.approx(
            (roc_auc(labels, scores), average_precision(labels, scores))
        )
        assert (row.tp + row.fp, row.tp + row.fn) == (
            sum(score >= 0.5 for score in scores),
            sum(labels),
        )


def test_metrics_dict_nests_confusion_matrix_and_classification_report(spark):
    pairs = [(1, 0.9), (0, 0.8), (0, 0.7), (0, 0.4), (0, 0.3), (0, 0.1)]
    result = metrics.metrics_to_dict(
        metrics.binary_metrics(make_scores(spark, case=pairs), ["name"]), "name"
    )["case"]
    report = result["classification_report"]
    assert result["confusion_matrix"] == [[3, 2], [0, 1]]
    assert report["0"] == {"precision": 1, "recall": 0.6, "f1": 0.75, "support": 5}
    assert (report["accuracy"], report["macro avg"]["f1"]) == pytest.approx(
        (4 / 6, (0.75 + 0.5) / 2)
    )
    assert report["weighted avg"]["recall"] == pytest.approx(report["accuracy"])


def test_class_report_omits_absent_class(spark):
    confusion_df = metrics.confusion_counts(
        make_scores(spark, case=[(0, 0.1)]), ["name"]
    )
    assert values(metrics.class_report(confusion_df, ["name"]), "entry", "f1") == [
        ("0", 1),
        ("macro avg", 1),
        ("weighted avg", 1),
    ]


def test_score_equal_to_threshold_is_predicted_positive(spark):
    sweep = metrics.threshold_sweep(
        make_scores(spark, case=[(1, percent / 100) for percent in range(101)]),
        ["name"],
    )
    assert values(sweep, "threshold_pct", "tp") == [
        (percent, 101 - percent) for percent in range(101)
    ]
