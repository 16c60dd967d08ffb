"""Unoptimized reference implementations of the statistics, used to compute expected test results."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd

from stockwright.ml.tasks import PredictionTask


def roc_auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    if labels.min() == labels.max():
        return 0.0
    negatives = scores[labels == 0]
    return np.mean(
        [
            (score > negatives).mean() + (score == negatives).mean() / 2
            for score in scores[labels == 1]
        ]
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    if labels.min() == labels.max():
        return 0.0
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def fit_reference_logistic(
    task: PredictionTask, train_df: pd.DataFrame
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit the logistic baseline with pandas preprocessing and Newton's method, and return a probability predictor."""
    medians = train_df[list(task.numeric)].astype(float).median().fillna(0)
    imputed_df = train_df[list(task.numeric)].astype(float).fillna(medians)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        scaled_df = (
            df[list(task.numeric)].astype(float).fillna(medians) - imputed_df.mean()
        ) / imputed_df.std(ddof=0).replace(0, 1)
        one_hot_features = [
            df[name].fillna(train_df[name].mode()[0]).to_numpy()[:, None]
            == train_df[name].dropna().unique()
            for name in task.categorical
        ]
        return np.column_stack([np.ones(len(df)), scaled_df, *one_hot_features])

    features = build_design_matrix(train_df)
    labels = train_df[task.label].to_numpy()
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (weights * (p - labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (features.T * (weights * p * (1 - p))) @ features + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return lambda df: 1 / (1 + np.exp(-build_design_matrix(df) @ coefficients))


def tree_shapley_values(nodes: dict, feature_values: list[float]) -> np.ndarray:
    """Compute exact Shapley values for one saved tree by enumerating every subset of the features it uses."""

    def expected_prediction(node, subset) -> float:
        if node.leftChild < 0:
            return node.prediction
        left = nodes[node.leftChild]
        right = nodes[node.rightChild]
        if node.split.featureIndex in subset:
            goes_left = (
                feature_values[node.split.featureIndex]
                <= node.split.leftCategoriesOrThreshold[0]
            )
            return expected_prediction(left if goes_left else right, subset)
        return (
            sum(
                child.impurityStats[0] * expected_prediction(child, subset)
                for child in (left, right)
            )
            / node.impurityStats[0]
        )

    features = sorted(
        {node.split.featureIndex for node in nodes.values() if node.leftChild >= 0}
    )
    subsets = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    subset_values = {
        subset: expected_prediction(nodes[0], subset) for subset in subsets
    }
    shapley_values = np.zeros(len(feature_values))
    for subset in subsets:
        for feature in set(features) - subset:
            shapley_values[feature] += (
                (subset_values[subset | {feature}] - subset_values[subset])
                / len(features)
                / comb(len(features) - 1, len(subset))
            )
    return shapley_values
