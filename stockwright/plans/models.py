"""Queries that train, apply and explain the two models. A model is trained only on request or if none is saved."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.analytics.bom import product_components
from stockwright.ml import (
    delay_features,
    explanations,
    metrics,
    scoring,
    stockout_features,
    training,
)
from stockwright.ml.registry import model_folder, get_saved_baseline, saved_model
from stockwright.ml.tasks import DELAY, STOCKOUT, PredictionTask
from stockwright.session import run_in_parallel
from stockwright.sources.extracts import read_tables

OPEN_ORDER_TABLES = ("purchase_orders", "parts", "suppliers")


def delay_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the late-delivery model, and compare it with the baseline."""
    return _train(spark, DELAY, folder)


def stockout_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the stockout model, and compare it with the baseline."""
    return _train(spark, STOCKOUT, folder)


def open_order_delay_scores(
    spark: SparkSession, folder: str, po_ids: list[str] | None = None
) -> DataFrame:
    """Predict each open order's probability of arriving late."""
    tables = read_tables(spark, folder, *OPEN_ORDER_TABLES)
    return scoring.open_order_scores(
        saved_model(spark, DELAY, folder), **tables, po_ids=po_ids
    )


def stockout_risk_scores(
    spark: SparkSession, folder: str, part_ids: list[str] | None = None
) -> DataFrame:
    """Predict each part's probability of falling to safety stock within 14 days."""
    tables = read_tables(spark, folder, *STOCKOUT.tables)
    return scoring.stock_risk_scores(
        saved_model(spark, STOCKOUT, folder), **tables, part_ids=part_ids
    )


def stockout_risk_scores_as_trained(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each part's stockout probability using the same 7-row and 14-row windows as in training."""
    tables = read_tables(spark, folder, *STOCKOUT.tables)
    return scoring.stock_risk_scores(
        saved_model(spark, STOCKOUT, folder), **tables, as_trained=True
    )


def products_at_stockout_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stockout risk across each finished good's components."""
    # The BOM traversal is many small jobs that need no model, so run it in parallel with training and scoring.
    traverse_bom = partial(
        product_components, **read_tables(spark, folder, "bom", "parts")
    )
    return scoring.products_at_risk(
        *run_in_parallel(
            spark, [partial(stockout_risk_scores, spark, folder), traverse_bom]
        )
    )


def delay_score_factors(
    spark: SparkSession, folder: str, po_ids: list[str] | None = None, top_n: int = 10
) -> DataFrame:
    """Return the top feature contributions to each open order's score."""
    model = saved_model(spark, DELAY, folder)
    features_df = _load_open_order_features(spark, folder, po_ids)
    return explanations.top_factors(
        model, features_df, "po_id", "delay_probability", top_n
    )


def stockout_score_factors(
    spark: SparkSession, folder: str, part_ids: list[str] | None = None, top_n: int = 10
) -> DataFrame:
    """Return the top feature contributions to each part's score."""
    model = saved_model(spark, STOCKOUT, folder)
    features_df = _load_current_stock_features(spark, folder, part_ids)
    return explanations.top_factors(
        model, features_df, "part_id", "risk_probability", top_n
    )


def delay_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the delay model's features by their effect on the scores of all open orders."""
    importance_df = explanations.feature_importance(
        saved_model(spark, DELAY, folder),
        _load_open_order_features(spark, folder),
        "po_id",
    )
    return importance_df.withColumnRenamed("rows_explained", "orders_explained")


def stockout_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the stockout model's features by their effect on the scores of all current parts."""
    model = saved_model(spark, STOCKOUT, folder)
    importance_df = explanations.feature_importance(
        model, _load_current_stock_features(spark, folder), "part_id"
    )
    return importance_df.withColumnRenamed("rows_explained", "parts_explained")


def delay_boosted_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved delay model's score for every order in its test period."""
    scored_df = _score_model_holdout(spark, DELAY, folder)
    return scored_df.select(
        "po_id", "order_date", "supplier_prior_delay_rate", DELAY.label, "probability"
    )


def stockout_boosted_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved stockout model's score for every part and day in its test period."""
    scored_df = _score_model_holdout(spark, STOCKOUT, folder)
    return scored_df.select(
        "part_id", "stock_date", "safety_stock_gap", STOCKOUT.label, "probability"
    )


def delay_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed late rate of holdout orders per score bin. Class weighting inflates the scores."""
    scored_df = _score_model_holdout(spark, DELAY, folder).selectExpr(
        f"{DELAY.label} AS label", "probability AS score"
    )
    return metrics.calibration(scored_df, by=[])


def delay_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic baseline's score for every order in the test period."""
    return _score_baseline_holdout(spark, DELAY, folder).select(
        "po_id", "order_date", DELAY.label, "probability"
    )


def stockout_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logistic baseline's score for every part and day in the test period."""
    return _score_baseline_holdout(spark, STOCKOUT, folder).select(
        "part_id", "stock_date", STOCKOUT.label, "probability"
    )


def delay_baseline_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each open order's baseline score into one signed contribution per feature."""
    return _baseline_contributions(
        spark, DELAY, folder, _load_open_order_features(spark, folder), "po_id"
    )


def stockout_baseline_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each part's current baseline score into one signed contribution per feature."""
    return _baseline_contributions(
        spark, STOCKOUT, folder, _load_current_stock_features(spark, folder), "part_id"
    )


def _load_open_order_features(
    spark: SparkSession, folder: str, po_ids: list[str] | None = None
) -> DataFrame:
    return delay_features.serving_features(
        **read_tables(spark, folder, *OPEN_ORDER_TABLES), po_ids=po_ids
    )


def _load_current_stock_features(
    spark: SparkSession, folder: str, part_ids: list[str] | None = None
) -> DataFrame:
    return stockout_features.serving_features(
        **read_tables(spark, folder, *STOCKOUT.tables), part_ids=part_ids
    )


def _score_baseline_holdout(
    spark: SparkSession, task: PredictionTask, folder: str
) -> DataFrame:
    return scoring.holdout_scores(
        get_saved_baseline(spark, task, folder),
        task,
        read_tables(spark, folder, *task.tables),
    )


def _score_model_holdout(
    spark: SparkSession, task: PredictionTask, folder: str
) -> DataFrame:
    return scoring.holdout_scores(
        saved_model(spark, task, folder), task, read_tables(spark, folder, *task.tables)
    )


def _baseline_contributions(
    spark: SparkSession, task: PredictionTask, folder: str, rows: DataFrame, key: str
) -> DataFrame:
    contributions_df = get_saved_baseline(spark, task, folder).contributions(rows)
    return contributions_df.select(
        key, "feature", "contribution", "base_value", "probability"
    )


def _train(spark: SparkSession, task: PredictionTask, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, *task.tables)
    return training.train_model(
        task, tables, model_folder(spark, task, folder)
    ).summary()
