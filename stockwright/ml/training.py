"""Train, evaluate, save and load models.

Each training run is saved to its own subfolder of ``<task>_model`` in the model folder. A run is committed once its
metadata is written there, and the latest committed run is current. A rerun therefore replaces the model atomically,
and a failed run leaves the previous one in use. ``<task>_metrics.json`` and ``<task>_metadata.json`` describe the
current run. Baselines are versioned the same way under ``<task>_baseline``, as they can be fitted independently.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.ml.baseline import BaselineModel
from stockwright.ml.boosted import BoostedModel
from stockwright.ml.metrics import binary_metrics, metrics_to_dict
from stockwright.ml.preparation import TrainingData
from stockwright.ml.split import TimeSplit
from stockwright.ml.tasks import PredictionTask
from stockwright.operators.checkpoints import materialize
from stockwright.session import run_in_parallel, iter_parallel_results
from stockwright.sources import files
from stockwright.sources.extracts import Tables
from stockwright.sources.records import records_to_dataframe

MODELS = ["baseline", "boosted"]


@dataclass(frozen=True)
class TrainingRun:
    """A boosted model and its baseline, with their test metrics as a DataFrame and as a nested ``report`` dict."""

    task: PredictionTask
    split: TimeSplit
    model: BoostedModel
    baseline: BaselineModel
    metrics: DataFrame
    report: dict[str, dict[str, Any]]

    def summary(self) -> DataFrame:
        """Return one row per model with the train/test split details and test metrics."""
        count_cols = [
            F.lit(getattr(self.split, name)).cast("bigint").alias(name)
            for name in ("train_rows", "test_rows", "test_positives")
        ]
        return self.metrics.select(
            "model",
            F.lit(self.split.cutoff).alias("cutoff"),
            *count_cols,
            *self.metrics.columns[1:],
        )

    def save(self, folder: str) -> None:
        """Save this run to the model folder and commit it as the task's current run."""
        spark, task = self.metrics.sparkSession, self.task
        run_path = _new_run_path(task, "model")
        baseline_path = _new_run_path(task, "baseline")
        common_fields = {
            "task": task.name,
            "cutoff": self.split.cutoff,
            "model": run_path,
        }
        metrics = common_fields | self.report
        metadata = common_fields | {
            "categorical_features": task.categorical,
            "numeric_features": task.numeric,
            "target": task.label,
            "boosting": asdict(task.boosting),
            "tree_levels": self.model.level_counts(),
            "max_train_rows": task.max_train_rows,
            "baseline": baseline_path,
        }
        self.model.save(spark, f"{folder}/{run_path}")
        self.baseline.save(spark, f"{folder}/{baseline_path}")
        files.write_json(spark, f"{folder}/{run_path}/metrics.json", metrics)
        files.publish_json(spark, f"{folder}/{run_path}/metadata.json", metadata)
        files.write_json(spark, f"{folder}/{task.name}_metrics.json", metrics)
        files.write_json(spark, f"{folder}/{task.name}_metadata.json", metadata)


def fit_and_evaluate(task: PredictionTask, tables: Tables) -> TrainingRun:
    """Fit and evaluate the baseline and boosted models using a time-based train/test split."""
    data = TrainingData.prepare(task, tables)
    spark = data.train.sparkSession
    baseline, boosted = run_in_parallel(
        spark, [partial(BaselineModel.fit, data), partial(BoostedModel.fit, data)]
    )
    scores_df = boosted.score(
        baseline.score(data.test).withColumnRenamed("probability", "baseline"),
        "boosted",
    )
    unpivoted_df = scores_df.unpivot(
        F.col(task.label).alias("label"), MODELS, "model", "score"
    )
    # Null-label rows do not affect the metrics, but keep each model in the result when the test set is empty.
    placeholder_df = records_to_dataframe(
        spark,
        [(None, name, 0.0) for name in MODELS],
        "label int, model string, score double",
    )
    metrics_df = materialize(
        binary_metrics(unpivoted_df.unionByName(placeholder_df), ["model"])
    )
    return TrainingRun(
        task,
        data.split,
        boosted,
        baseline,
        metrics_df,
        metrics_to_dict(metrics_df, "model"),
    )


def train_model(task: PredictionTask, tables: Tables, folder: str) -> TrainingRun:
    """Fit, evaluate and save one task's model."""
    run = fit_and_evaluate(task, tables)
    run.save(folder)
    return run


def train_models(
    tasks: Iterable[PredictionTask], tables: Tables, folder: str
) -> Iterator[TrainingRun]:
    """Train a model per task, saving and yielding the runs in order. Runs after a failed task are not saved.

    Models are fitted concurrently because boosting is a long series of short jobs that leaves most of a cluster idle.
    """
    spark = next(iter(tables.values())).sparkSession
    for run in iter_parallel_results(
        spark, [partial(fit_and_evaluate, task, tables) for task in tasks]
    ):
        run.save(folder)
        yield run


def load_model(spark: SparkSession, task: PredictionTask, folder: str) -> BoostedModel:
    """Load the task's current model from the model folder."""
    run_path = _find_current_run(spark, task, folder)
    if run_path is None:
        raise FileNotFoundError(
            f"There is no {task.name} model in {folder}; train one first."
        )
    return BoostedModel.load(spark, run_path)


def load_or_train(
    spark: SparkSession, task: PredictionTask, tables: Tables, folder: str
) -> BoostedModel:
    """Load the saved model, first training it on ``tables`` and saving it if none exists."""
    if _find_current_run(spark, task, folder) is None:
        train_model(task, tables, folder)
    return load_model(spark, task, folder)


def load_or_fit_baseline(
    spark: SparkSession, task: PredictionTask, tables: Tables, folder: str
) -> BaselineModel:
    """Load the saved baseline, or fit one on ``tables`` and save it if none exists."""
    if baseline_file := files.find_last_match(
        spark, f"{folder}/{task.name}_baseline/*/baseline.json"
    ):
        return BaselineModel.load(spark, baseline_file.removesuffix("/baseline.json"))
    baseline = BaselineModel.fit(TrainingData.prepare(task, tables))
    baseline.save(spark, f"{folder}/{_new_run_path(task, 'baseline')}")
    return baseline


def _new_run_path(task: PredictionTask, artifact_type: str) -> str:
    return f"{task.name}_{artifact_type}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _find_current_run(
    spark: SparkSession, task: PredictionTask, folder: str
) -> str | None:
    metadata_file = files.find_last_match(
        spark, f"{folder}/{task.name}_model/*/metadata.json"
    )
    return metadata_file and metadata_file.removesuffix("/metadata.json")
