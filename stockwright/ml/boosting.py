"""Histogram-based gradient boosting on log loss, using one Spark job per tree.

Rows are binned once and cached on the executors. Each job aggregates errors by node and bin, and only those histograms
are collected to the driver. Growing trees sequentially would take one job per level, so training is pipelined: each job
adds a level to up to ``depth`` trees and completes the oldest. A tree's final splits and all its leaf values fit the
residuals of all previous trees, but its upper splits are chosen while up to ``depth - 1`` of them are still incomplete.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockwright.ml import histograms
from stockwright.ml.tasks import BoostingConfig
from stockwright.operators.partitions import compute_partition_count
from stockwright.operators.totals import total_on_executors
from stockwright.session import get_shared_folder

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

# Approximate sample size for computing quantile bin edges. Binning and training still use all rows.
EDGE_ROWS = 50_000
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
# Rewrite the cached blocks only periodically, since re-evaluating a few trees is cheaper than a rewrite.
TREES_PER_REWRITE, TREES_PER_CHECKPOINT = 5, 50
# With this weight, the first tree predicts the mean of the labels encoded as -1 and 1.
FIRST_TREE_WEIGHT = 0.5


class Split(NamedTuple):
    """A node split. Rows go right if ``feature`` exceeds ``threshold``, i.e. bins ``low`` to ``high`` of ``column``."""

    feature: int
    threshold: float
    column: int
    low: int
    high: int


class Tree(NamedTuple):
    """A fitted tree: node splits (or ``None``) by level, and each leaf's row count, weight and weighted residual."""

    levels: list[list[Split | None]]
    leaves: np.ndarray
    weight: float

    @property
    def values(self) -> np.ndarray:
        """Each leaf's contribution to the margin (half the log-odds)."""
        return self.weight * _mean_residual(self.leaves)


def grow_trees(
    train_df: DataFrame,
    level_counts: Sequence[int],
    rows: int,
    positive_weight: float,
    config: BoostingConfig,
) -> list[Tree]:
    """Train boosted trees on ``train_df``, a materialized DataFrame whose row count is ``rows``.

    The columns must be a 0/1 label, then numeric features, then categorical features, all non-null. Each categorical
    column holds a level index from 1 to its entry in ``level_counts``, or 0 for any other level. The trees use the
    numeric features followed by a one-hot indicator per level.
    """
    numeric_df = train_df.select(
        train_df.columns[1 : len(train_df.columns) - len(level_counts)]
    )
    sample = numeric_df.sample(min(1.0, EDGE_ROWS / rows), config.seed).toArrow()
    edges = [
        _compute_bin_edges(column.to_numpy(), config.bins) for column in sample.columns
    ]
    min_leaf_rows = max(
        1, min(config.min_leaf_rows, math.ceil(config.min_leaf_share * rows))
    )
    splitter = _Splitter(edges, level_counts, positive_weight, min_leaf_rows, config)
    tasks = compute_partition_count(
        train_df.sparkSession, rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    build_histograms = partial(
        histograms.error_totals, widths=splitter.widths, row_share=config.row_share
    )
    rewrite_block = partial(histograms.with_samples, row_share=config.row_share)

    get_shared_folder(train_df.sparkSession)
    cached_rdds = [
        _build_binned_blocks(train_df, edges, max(splitter.widths), tasks, config.seed)
    ]
    trees, active_trees, pending_updates = [], {}, []
    try:
        for step in range(config.trees + config.depth - 1):
            if step < config.trees:
                active_trees[step] = []
            if len(pending_updates) == TREES_PER_REWRITE:
                next_ids = range(
                    len(trees), min(step + TREES_PER_REWRITE, config.trees)
                )
                cached_rdds.append(
                    cached_rdds[-1].map(
                        partial(rewrite_block, finished=pending_updates, trees=next_ids)
                    )
                )
                pending_updates = []
                if len(trees) % TREES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            blocks = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
            rules = {
                tree_id: _extract_split_rules(levels)
                for tree_id, levels in active_trees.items()
            }
            task_histograms = blocks.mapPartitions(
                partial(build_histograms, finished=pending_updates, growing=rules)
            )
            for tree_id, histogram in total_on_executors(
                task_histograms, histograms.add_totals
            ).items():
                splits, child_stats = splitter.best_splits(histogram)
                active_trees[tree_id].append(splits)
                if len(active_trees[tree_id]) == config.depth:
                    weight = config.learning_rate if trees else FIRST_TREE_WEIGHT
                    trees.append(Tree(active_trees.pop(tree_id), child_stats, weight))
                    pending_updates.append(
                        (_extract_split_rules(trees[-1].levels), trees[-1].values)
                    )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
                # Data locality pins tasks to their cached blocks, which other jobs may have skewed onto a few
                # executors. Reloading from the checkpoint rebalances them across the available cores.
                if blocks.isCheckpointed():
                    blocks.unpersist(blocking=True)
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees


class _Splitter:
    """Enumerates candidate splits from the bins and selects the best one for each node."""

    def __init__(
        self,
        edges: Sequence[np.ndarray],
        level_counts: Sequence[int],
        positive_weight: float,
        min_leaf_rows: int,
        config: BoostingConfig,
    ) -> None:
        self.widths = [len(thresholds) + 1 for thresholds in edges] + [
            count + 1 for count in level_counts
        ]
        self.splits = [
            Split(column, float(threshold), column, i + 1, len(thresholds))
            for column, thresholds in enumerate(edges)
            for i, threshold in enumerate(thresholds)
        ]
        self.inputs = len(edges)
        for column, count in enumerate(level_counts, start=len(edges)):
            self.splits += [
                Split(self.inputs + i, 0.5, column, i + 1, i + 1) for i in range(count)
            ]
            self.inputs += count
        offsets = np.cumsum([0, *self.widths])
        self.feature = np.array([split.feature for split in self.splits], int)
        self.first_bin = np.array(
            [offsets[split.column] + split.low for split in self.splits], int
        )
        self.last_bin = np.array(
            [offsets[split.column] + split.high for split in self.splits], int
        )
        self.positive_weight = positive_weight
        self.min_leaf_rows = min_leaf_rows
        self.inputs_per_node = math.ceil(config.column_share * self.inputs)
        self.random = np.random.default_rng(config.seed)

    def best_splits(
        self, histogram: np.ndarray
    ) -> tuple[list[Split | None], np.ndarray]:
        """Return the split that most reduces each node's squared residuals, and the statistics of all child nodes."""
        (negatives, positives), (negative_errors, positive_errors) = histogram.cumsum(
            axis=-1
        )
        residual = (
            4
            * (self.positive_weight * positive_errors - negative_errors)
            / histograms.ERROR_STEPS
        )
        prefix_sums = np.stack(
            [
                negatives + positives,
                negatives + self.positive_weight * positives,
                residual,
            ]
        )
        parent = prefix_sums[:, :, self.widths[0] - 1, None]
        num_nodes = len(negatives)
        right = prefix_sums[:, :, self.last_bin] - prefix_sums[:, :, self.first_bin - 1]
        left = parent - right
        ranks = self.random.random((num_nodes, self.inputs)).argsort(axis=1)
        is_valid = (ranks[:, self.feature] < self.inputs_per_node) & (
            np.fmin(left[0], right[0]) >= self.min_leaf_rows
        )
        gains = (
            is_valid
            * left[1]
            * right[1]
            * (_mean_residual(left) - _mean_residual(right)).round(9) ** 2
        )
        splits = [None] * num_nodes
        child_stats = np.concatenate([parent, np.zeros_like(parent)], axis=2)
        for node in np.flatnonzero((gains > 0).any(axis=1)):
            best = gains[node].argmax()
            splits[node] = self.splits[best]
            child_stats[:, node] = np.column_stack(
                [left[:, node, best], right[:, node, best]]
            )
        return splits, child_stats.reshape(len(child_stats), -1)


def _mean_residual(stats: np.ndarray) -> np.ndarray:
    row_count, weight, residual = stats
    return np.divide(residual, weight, out=np.zeros_like(residual), where=row_count > 0)


def _extract_split_rules(levels: list[list[Split | None]]) -> list[list]:
    return [
        [split and (split.column, split.low, split.high) for split in level]
        for level in levels
    ]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, keeping only those at quantiles if over ``max_bins``."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantile_indices = np.searchsorted(
            counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
        )
        lower_indices = np.unique(quantile_indices.clip(max=lower_indices[-1]))
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _build_binned_blocks(
    train_df: DataFrame,
    edges: Sequence[np.ndarray],
    max_bins: int,
    tasks: int,
    seed: int,
) -> RDD:
    """Bin the training rows into an RDD of blocks. Block contents depend on the input partitioning, not on ``tasks``.

    Each job waits for its largest task, so individual blocks are assigned to tasks round-robin to avoid skew.
    """
    code_dtype = np.min_scalar_type(max_bins)
    num_cols = len(train_df.columns) - 1
    block_rows = histograms.BLOCK_ROWS
    num_partitions = train_df.rdd.getNumPartitions()

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        label, *features = (column.to_numpy() for column in batch.columns)
        return np.array(
            [label, *map(np.searchsorted, edges, features), *features[len(edges) :]],
            code_dtype,
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned = np.concatenate(
            [np.empty((num_cols + 1, 0), code_dtype), *map(bin_batch, batches)], axis=1
        )
        partition_id = TaskContext.get().partitionId()
        block_ids = itertools.count(partition_id, num_partitions)
        for label in (0, 1):
            codes = binned[1:, binned[0] == label]
            for start in range(0, codes.shape[1], block_rows):
                header = {
                    "task": next(block_ids) % tasks,
                    "part": partition_id,
                    "start": start,
                    "label": label,
                }
                yield pa.RecordBatch.from_pylist(
                    [header | {"codes": codes[:, start : start + block_rows].tobytes()}]
                )

    def deserialize_block(row: Row) -> tuple:
        codes = np.frombuffer(row.codes, code_dtype).reshape(num_cols, -1)
        return (
            (seed, row.part, row.start, row.label),
            row.label,
            codes,
            np.zeros(codes.shape[1], np.float32),
        )

    blocks_df = train_df.mapInArrow(
        serialize_blocks, "task long, part long, start long, label long, codes binary"
    )
    return blocks_df.repartitionById(tasks, F.col("task").cast("int")).rdd.map(
        deserialize_block
    )
