"""Resolve the saved models for a data folder.

Models are stored in the folder set by ``spark.stockwright.modelDir``. If it is unset, they go to the shared folder
under a hash of the task's settings and input file fingerprints, so a stale model is never loaded for different data.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import SparkSession

from stockwright.ml.baseline import BaselineModel
from stockwright.ml.boosted import BoostedModel
from stockwright.ml.tasks import TASKS, PredictionTask
from stockwright.ml.training import load_or_fit_baseline, load_or_train
from stockwright.session import run_in_parallel, get_shared_folder
from stockwright.sources.extracts import read_tables, table_fingerprint

MODEL_FOLDER_SETTING = "spark.stockwright.modelDir"


def model_folder(spark: SparkSession, task: PredictionTask, folder: str) -> str:
    """Return the model storage path for a task and data folder."""
    if configured_folder := spark.conf.get(MODEL_FOLDER_SETTING, None):
        return configured_folder
    cache_key = repr(
        [task, *(table_fingerprint(spark, folder, name) for name in task.tables)]
    )
    return f"{get_shared_folder(spark)}/stockwright/models-{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}"


def saved_model(spark: SparkSession, task: PredictionTask, folder: str) -> BoostedModel:
    """Load the task's saved model, or train one on the data folder if none exists."""
    return load_or_train(
        spark,
        task,
        read_tables(spark, folder, *task.tables),
        model_folder(spark, task, folder),
    )


def get_saved_models(spark: SparkSession, folder: str) -> dict[str, BoostedModel]:
    """Return the :func:`saved_model` of every task, keyed by task name."""
    models = run_in_parallel(
        spark, [partial(saved_model, spark, task, folder) for task in TASKS.values()]
    )
    return dict(zip(TASKS, models, strict=True))


def get_saved_baseline(
    spark: SparkSession, task: PredictionTask, folder: str
) -> BaselineModel:
    """Load the task's saved baseline, or fit one on the data folder if none exists."""
    tables = read_tables(spark, folder, *task.tables)
    return load_or_fit_baseline(spark, task, tables, model_folder(spark, task, folder))
