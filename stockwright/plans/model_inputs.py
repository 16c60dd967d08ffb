"""Queries for the features, train/test split and preprocessing of the delay and stockout models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.analytics.inventory import deduplicate_inventory
from stockwright.ml import delay_features, preparation, stockout_features
from stockwright.ml.split import (
    TRAIN_FRACTION,
    is_train,
    split_summary,
    compute_time_split,
)
from stockwright.ml.tasks import DELAY, STOCKOUT, PredictionTask
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import union_all
from stockwright.session import run_in_parallel
from stockwright.sources.extracts import read_table, read_tables


def delay_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered order with its supplier history features and late-delivery label."""
    return delay_features.training_features(
        **read_tables(spark, folder, "purchase_orders", "parts")
    )


def delay_serving_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay model's features for every open order."""
    return delay_features.serving_features(
        **read_tables(spark, folder, "purchase_orders", "parts", "suppliers")
    )


def delay_features_known_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time features for each delivered order, using only deliveries known when it was placed."""
    return delay_features.point_in_time_features(
        **read_tables(spark, folder, "purchase_orders")
    )


def stockout_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return recent demand features and the future safety stock breach label for each part and day."""
    return stockout_features.training_features(
        **read_tables(spark, folder, "inventory", "parts")
    )


def stockout_serving_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stockout model's features for every part in the latest snapshot."""
    return stockout_features.serving_features(
        **read_tables(spark, folder, "inventory", "parts")
    )


def stockout_feature_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stockout serving features with the training features to show training-serving skew."""
    return stockout_features.feature_skew(
        **read_tables(spark, folder, "inventory", "parts")
    )


def stockout_label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per day, the stockout labels computed from fewer than 14 subsequent rows."""
    return stockout_features.label_coverage(
        **read_tables(spark, folder, "inventory", "parts")
    )


def time_split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cutoff date, class counts and positive class weight for both tasks."""
    orders_df = delay_features.label_orders(
        read_table(spark, folder, "purchase_orders")
    )
    inventory_df = stockout_features.label_stock_days(
        **read_tables(spark, folder, "inventory", "parts")
    )
    return split_summary(orders_df, DELAY).unionByName(
        split_summary(inventory_df, STOCKOUT)
    )


def numeric_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imputation value, centre, scale and test-period range of every numeric feature."""

    def fit_scaling(task: PredictionTask) -> DataFrame:
        features_df = task.training_rows(read_tables(spark, folder, *task.tables))
        features_df = materialize(
            features_df.select(task.date, task.label, *task.numeric)
        )
        scaling_df = preparation.fit_numeric_scaling(
            features_df,
            task.numeric,
            is_train(task, compute_time_split(features_df, task).cutoff),
        )
        return scaling_df.select(F.lit(task.name).alias("task"), "*")

    return union_all(
        run_in_parallel(
            spark, [partial(fit_scaling, DELAY), partial(fit_scaling, STOCKOUT)]
        )
    )


def categorical_feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hot indices of each delivered order's supplier, part and category."""
    orders_df = delay_features.label_orders(
        read_table(spark, folder, "purchase_orders"), "part_id"
    )
    features_df = materialize(
        orders_df.join(
            read_table(spark, folder, "parts").select("part_id", "category"),
            "part_id",
            "left",
        )
    )
    train_filter = is_train(DELAY, compute_time_split(features_df, DELAY).cutoff)
    encoding = preparation.CategoryEncoding.fit(
        features_df.filter(train_filter), DELAY.categorical
    )
    return encoding.encode(features_df).select(
        "po_id",
        train_filter.alias("is_train"),
        F.col("supplier_id_slot").alias("supplier_slot"),
        F.col("part_id_slot").alias("part_slot"),
        "category_slot",
        F.lit(encoding.slot_count).cast("bigint").alias("slot_count"),
    )


def approx_training_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate imputation medians and split dates in one pass over each table."""
    inventory_df = deduplicate_inventory(
        read_table(spark, folder, "inventory"), *stockout_features.FLOWS
    )
    orders_df = delay_features.label_orders(
        read_table(spark, folder, "purchase_orders"), "quantity", "unit_price"
    )
    cutoff = float(TRAIN_FRACTION)
    inventory_quantiles = {
        "consumed_quantity": 0.5,
        "received_quantity": 0.5,
        "stock_date": cutoff,
    }
    order_quantiles = {"quantity": 0.5, "unit_price": 0.5, "order_date": cutoff}
    return preparation.approx_quantiles(inventory_df, inventory_quantiles).unionByName(
        preparation.approx_quantiles(orders_df, order_quantiles)
    )
