"""Queries that evaluate the heuristic scores for both prediction tasks, which any model should outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.ml import metrics
from stockwright.ml.scoring import rule_of_thumb_scores
from stockwright.operators.checkpoints import materialize
from stockwright.session import new_work_folder
from stockwright.sources import files
from stockwright.sources.extracts import read_tables


def binary_score_metrics(
    spark: SparkSession, folder: str, threshold: float = metrics.THRESHOLD
) -> DataFrame:
    """Return exact confusion matrix counts, rates and AUC metrics per task, and write them to a JSON file."""
    metrics_df = materialize(
        metrics.binary_metrics(
            _load_heuristic_scores(spark, folder), ["task"], threshold
        )
    )
    path = f"{new_work_folder(spark, 'evaluation')}/metrics.json"
    files.write_json(spark, path, metrics.metrics_to_dict(metrics_df, "task"))
    return metrics_df


def classification_report(
    spark: SparkSession, folder: str, threshold: float = metrics.THRESHOLD
) -> DataFrame:
    """Return precision, recall, F1 and support per task and class, with their averages."""
    return metrics.class_report(
        metrics.confusion_counts(
            _load_heuristic_scores(spark, folder), ["task"], threshold
        ),
        ["task"],
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision and recall at each alert threshold."""
    return metrics.threshold_sweep(_load_heuristic_scores(spark, folder), ["task"])


def approx_score_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Return ROC AUC and average precision per task, overall and by month, for monitoring."""
    periods = F.explode(F.array(F.lit("all"), F.date_format("day", "yyyy-MM")))
    return metrics.auc_metrics(
        _load_heuristic_scores(spark, folder).withColumn("period", periods),
        ["task", "period"],
    )


def _load_heuristic_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rule_of_thumb_scores(
        **read_tables(spark, folder, "purchase_orders", "inventory", "parts")
    )
