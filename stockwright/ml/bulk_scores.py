"""Vectorized batch scoring for saved trees. Each distinct split condition is evaluated once for all trees."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.ml import histograms

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

BATCHES_PER_BLOCK = 5


def tree_probability(
    nodes: Mapping[tuple[int, int], dict], weights: Sequence[float], features: Column
) -> Column:
    """Return the positive-class probability for a feature array, matching Spark ML's output for the same trees."""
    trees = [
        _to_level_order(nodes, tree_id, weight)
        for tree_id, weight in enumerate(weights)
    ]

    @F.arrow_udf("double")
    def predict_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
            rows = pa.concat_arrays(block_batches)
            feature_matrix = rows.flatten().to_numpy().reshape(len(rows), -1).T.copy()
            # Match Spark ML, which routes NaN to the right child.
            feature_matrix[np.isnan(feature_matrix)] = math.inf
            *_, margins = histograms.update_margins(
                (None, None, feature_matrix, np.zeros(len(rows))), trees
            )
            yield pa.array(margins)

    return 1 - 1 / (1 + F.exp(2 * predict_margin(features)))


def _to_level_order(
    nodes: Mapping[tuple[int, int], dict], tree_id: int, weight: float
) -> tuple[list[list], np.ndarray]:
    """Convert a tree to the level-order format of :mod:`histograms`, repeating shallow leaves to pad to full depth."""

    def get_split_rule(node: dict) -> tuple | None:
        return (
            None
            if node["left"] < 0
            else (
                node["feature"],
                math.nextafter(node["threshold"], math.inf),
                math.inf,
            )
        )

    levels, level_nodes = [], [nodes[tree_id, 0]]
    while any(rules := list(map(get_split_rule, level_nodes))):
        levels.append(rules)
        level_nodes = [
            nodes.get((tree_id, node[side]), node)
            for node in level_nodes
            for side in ("left", "right")
        ]
    return levels, weight * np.array([node["prediction"] for node in level_nodes])
