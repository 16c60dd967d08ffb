"""Variant of :mod:`logistic` for models with too many coefficients to broadcast and collect on every iteration.

Rows are shuffled once by the highest-cardinality categorical feature. Each of its coefficients is then local to one
task, which solves for it. L-BFGS optimises the remaining shared coefficients and converges to the same minimum.
"""

from __future__ import annotations

import math
import pickle
import warnings
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.ml import likelihood
from stockwright.ml.logistic import INTERCEPT_SLOT, MAX_ITERATIONS
from stockwright.operators.checkpoints import materialize
from stockwright.operators.partitions import compute_partition_count
from stockwright.operators.totals import total_on_executors

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(likelihood)

# A level with more rows than this is salted across tasks, and its coefficient is shared.
BLOCK_ROWS = 200_000
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
# The fit has converged when a full step's predicted decrease is below this fraction of the loss.
TOLERANCE = 1e-10
REMEMBERED_STEPS = 10


def fit_wide_logistic(
    train_df: DataFrame, num_numeric: int, levels: DataFrame, rows: int
) -> DataFrame:
    """Minimise the weighted sum of log losses plus an L2 penalty of half the sum of squared coefficients.

    ``train_df`` has ``rows`` rows, each with a label, a weight, ``num_numeric`` numeric features, and then one slot
    column named after each categorical feature, all non-null. ``levels`` gives the ``column_name`` and ``count`` of
    each ``slot``. Categorical slots follow the numeric features, in one contiguous range per feature.
    """
    spark = train_df.sparkSession
    slot_ranges = (
        levels.groupBy("column_name").agg(F.min("slot"), F.max("slot") + 1).collect()
    )
    partition_col, start, end = max(
        sorted(slot_ranges), key=lambda row: row[2] - row[1]
    )
    hot_slots = (
        levels.filter(
            (F.col("column_name") == partition_col) & (F.col("count") > BLOCK_ROWS)
        )
        .select("slot")
        .collect()
    )
    hot_slots = sorted(row.slot for row in hot_slots)
    shared_slots = np.r_[
        INTERCEPT_SLOT:start, hot_slots, end : max(row[2] for row in slot_ranges)
    ].astype(np.int64)

    tasks = compute_partition_count(spark, rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)
    salted_df = train_df.withColumn(
        "_salt", F.when(F.col(partition_col).isin(hot_slots), F.spark_partition_id())
    )
    partitioned_df = salted_df.repartition(
        tasks * math.ceil(rows / tasks / BLOCK_ROWS), partition_col, "_salt"
    )
    blocks = _blocks(
        partitioned_df.drop("_salt"), num_numeric, partition_col, shared_slots, tasks
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        shared_bc = spark.sparkContext.broadcast(
            _minimise(blocks, len(shared_slots), num_numeric + 1)
        )
        local_rdd = blocks.map(
            lambda block: (
                block[4].tolist(),
                likelihood.solve_local_coefficients(block, shared_bc.value)[0].tolist(),
            )
        )
        local_df = spark.createDataFrame(
            local_rdd, "slot array<long>, coefficient array<double>", verifySchema=False
        )
        shared_df = spark.createDataFrame(
            pa.table({"slot": shared_slots, "coefficient": shared_bc.value})
        )
        return materialize(
            local_df.select(F.inline(F.arrays_zip("slot", "coefficient"))).unionByName(
                shared_df
            )
        )
    finally:
        blocks.unpersist()


def _blocks(
    train_df: DataFrame,
    num_numeric: int,
    partition_col: str,
    shared_slots: np.ndarray,
    tasks: int,
) -> RDD:
    """Pack each partition into up to two blocks, split by whether the ``partition_col`` level is local or shared.

    Partitions are assigned round-robin to ``tasks`` tasks. Coalescing would group them by locality and can cause skew.
    """

    def build_block(rows: pa.Table, local_slots: np.ndarray) -> tuple:
        labels, weights, *features = (column.to_numpy() for column in rows.columns)
        dense = np.array([np.ones(len(rows)), *features[:num_numeric]], np.float32)
        indices = (
            np.searchsorted(shared_slots, features[num_numeric:])
            .astype(np.int32)
            .reshape(-1, len(rows))
        )
        return (
            labels.astype(np.int8),
            weights.astype(np.float32),
            dense,
            indices,
            *np.unique(local_slots, return_counts=True),
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by(partition_col)
        is_shared = np.isin(table[partition_col].to_numpy(), shared_slots)
        local_rows = table.filter(~is_shared)
        shared_rows = table.filter(is_shared)
        for rows, local_slots in (
            local_rows.drop_columns(partition_col),
            local_rows[partition_col].to_numpy(),
        ), (shared_rows, shared_slots[:0]):
            if len(rows):
                block = pickle.dumps(build_block(rows, local_slots))
                yield pa.record_batch(
                    {"part": [TaskContext.get().partitionId()], "block": [block]}
                )

    packed_df = train_df.mapInArrow(pack_partition, "part long, block binary")
    return packed_df.repartitionById(tasks, F.col("part").cast("int")).rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _minimise(blocks: RDD, num_shared: int, num_dense: int) -> np.ndarray:
    """Fit the shared coefficients with L-BFGS and return them with the unpenalised intercept first.

    The curvature is recomputed on iterations that are powers of two.
    """
    penalty = np.r_[0.0, np.ones(num_shared - 1)]

    def evaluate(
        coefs: np.ndarray, with_curvature: bool
    ) -> tuple[float, np.ndarray, list]:
        coefs_bc = blocks.context.broadcast(coefs)
        partition_totals = blocks.mapPartitions(
            partial(
                likelihood.loss_totals, shared=coefs_bc, with_curvature=with_curvature
            )
        )
        loss, gradient, *curvature = total_on_executors(
            partition_totals, likelihood.add_totals
        )
        coefs_bc.destroy()
        if with_curvature:
            curvature = [
                curvature[0] + np.diag(penalty[:num_dense]),
                curvature[1][num_dense:] + penalty[num_dense:],
            ]
        return (
            loss + (penalty * coefs) @ coefs / 2,
            gradient + penalty * coefs,
            curvature,
        )

    coefs, history = np.zeros(num_shared), deque(maxlen=REMEMBERED_STEPS)
    loss, gradient, curvature = evaluate(coefs, True)
    if not math.isfinite(loss):
        raise ValueError("The logistic fit needs finite inputs.")
    for iteration in range(1, MAX_ITERATIONS + 1):
        step = -_apply_inverse_hessian(gradient, history, *curvature)
        while -(gradient @ step) > TOLERANCE * loss:
            new_loss, new_gradient, new_curvature = evaluate(
                coefs + step, iteration.bit_count() == 1
            )
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            return coefs
        history.append((step, new_gradient - gradient))
        coefs, loss, gradient, curvature = (
            coefs + step,
            new_loss,
            new_gradient,
            new_curvature or curvature,
        )
    warnings.warn(
        f"The logistic fit had not converged after {MAX_ITERATIONS} iterations.",
        stacklevel=3,
    )
    return coefs


def _apply_inverse_hessian(
    gradient: np.ndarray,
    history: Sequence[tuple],
    dense_hessian: np.ndarray,
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion, using the computed curvature as the initial Hessian."""
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    result = np.r_[
        np.linalg.solve(dense_hessian, result[: len(dense_hessian)]),
        result[len(dense_hessian) :] / hessian_diag,
    ]
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
