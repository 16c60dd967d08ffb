"""Binary classification metrics.

A scored DataFrame has a 0/1 ``label``, a ``score`` between 0 and 1, and the grouping columns ``by`` that identify
each evaluation. Rows are pre-aggregated by score, and a ratio with a zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ratio_or_zero, sum_where
from stockwright.operators.checkpoints import materialize_with_count
from stockwright.operators.running import slice_by_quantiles, totals_before

THRESHOLD = 0.5
COUNT_COLUMNS = ["tp", "fp", "fn", "tn"]
RATE_COLUMNS = ["precision", "recall", "f1"]
AUC_COLUMNS = ["roc_auc", "pr_auc"]


def confusion_counts(
    scored_df: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Count true and false positives and negatives, predicting 1 for scores at or above ``threshold``."""
    counts = _count_labels(
        scored_df, by, (F.col("score") >= threshold).alias("predicted")
    )
    return counts.groupBy(*by).agg(*_confusion_exprs(F.col("predicted")))


def binary_metrics(
    scored_df: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, and the exact ROC AUC and average precision.

    Tied scores count half in ROC AUC, average precision is not interpolated, and both are 0 unless
    both labels occur.
    """
    counts = _count_labels(scored_df, by, F.col("score")).withColumn(
        "descending", 0.0 - F.col("score")
    )
    counts, num_scores = materialize_with_count(counts)
    running_totals = {
        "positives_above": F.col("positives"),
        "negatives_above": F.col("negatives"),
    }
    return (
        totals_before(
            slice_by_quantiles(counts, [*by, "descending"], rows=num_scores),
            by,
            ["descending"],
            running_totals,
        )
        .groupBy(*by)
        .agg(*_confusion_exprs(F.col("score") >= threshold), *_auc_exprs())
        .select(*by, *COUNT_COLUMNS, *_rate_exprs(), *AUC_COLUMNS)
    )


def auc_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ROC AUC and PR AUC from :func:`binary_metrics`, with row and positive counts.

    Scores are not binned, because no fixed bin width bounds the error where they cluster. Aggregating by score and
    ranking within quantile slices is exact, and shuffles one row per distinct score.
    """
    return binary_metrics(scored_df, by).selectExpr(
        *by, "tp + fp + fn + tn AS row_count", "tp + fn AS positives", *AUC_COLUMNS
    )


def threshold_sweep(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates at every integer percentage threshold from 0 to 100."""
    # Compare with the nearest percentage to avoid floating-point error: 0.29 * 100 is slightly less than 29.
    nearest_pct = F.rint(F.col("score") * 100).cast("int")
    floor_pct = (
        F.when(F.col("score") >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .alias("reached")
    )
    return (
        _count_labels(scored_df, by, floor_pct)
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(*_confusion_exprs(F.col("reached") >= F.col("threshold_pct")))
        .select("*", *_rate_exprs())
    )


def calibration(
    scored_df: DataFrame, by: Sequence[str], num_bands: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width score bands numbered from 1."""
    band = F.least(
        F.width_bucket("score", F.lit(0), F.lit(1), num_bands), F.lit(num_bands)
    ).cast("int")
    return scored_df.groupBy(*by, band.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("observed_rate"),
    )


def class_report(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute rates for each observed class from confusion counts, with their macro and weighted averages."""
    class_metrics = (
        confusion_df.selectExpr(
            *by,
            "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
            "stack(2, '0', tn, fn, fp, '1', tp, fp, fn) AS (class, hits, false_alarms, misses)",
        )
        .toDF(*by, "accuracy", "class", "tp", "fp", "fn")
        .filter("tp + fp + fn > 0")
        .select(*by, "accuracy", "class", *_rate_exprs(), F.expr("tp + fn AS support"))
    )
    return (
        class_metrics.selectExpr(
            "*",
            "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', support) AS (entry, weight)",
        )
        .groupBy(*by, "entry")
        .agg(
            *[
                F.expr(f"sum({rate} * weight) / sum(weight) AS {rate}")
                for rate in RATE_COLUMNS
            ],
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def metrics_to_dict(metrics: DataFrame, by: str) -> dict[str, dict[str, Any]]:
    """Collect the small :func:`binary_metrics` result into a nested dict. Confusion matrix rows are the true labels."""
    result = {
        row[by]: {
            **{name: row[name] for name in RATE_COLUMNS + AUC_COLUMNS},
            "confusion_matrix": [[row.tn, row.fp], [row.fn, row.tp]],
            "classification_report": {},
        }
        for row in sorted(metrics.collect())
    }
    for row in sorted(class_report(metrics, [by]).collect()):
        entries = {
            "accuracy": row.accuracy,
            row.entry: {name: row[name] for name in (*RATE_COLUMNS, "support")},
        }
        result[row[by]]["classification_report"].update(entries)
    return result


def _count_labels(scored_df: DataFrame, by: Sequence[str], bucket: Column) -> DataFrame:
    return scored_df.groupBy(*by, bucket).agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )


def _confusion_exprs(predicted: Column) -> list[Column]:
    positives = F.col("positives")
    negatives = F.col("negatives")
    return [
        sum_where(predicted, positives).alias("tp"),
        sum_where(predicted, negatives).alias("fp"),
        sum_where(~predicted, positives).alias("fn"),
        sum_where(~predicted, negatives).alias("tn"),
    ]


def _rate_exprs() -> list[Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def _auc_exprs() -> list[Column]:
    """Build AUC aggregates from label counts and running totals. Products use doubles: pair counts can overflow bigint."""
    has_both_labels = "sum(positives) > 0 AND sum(negatives) > 0"
    concordant_pairs = "sum(negatives * (positives_above + positives / 2))"
    precision = "try_divide(positives_above + positives, positives_above + positives + negatives_above + negatives)"
    return [
        F.expr(
            f"if({has_both_labels}, {concordant_pairs} / sum(positives) / sum(negatives), 0) AS roc_auc"
        ),
        F.expr(
            f"if({has_both_labels}, sum(positives * {precision}) / sum(positives), 0) AS pr_auc"
        ),
    ]
