"""Logistic regression baseline for evaluating the gradient-boosted trees."""

from __future__ import annotations

import datetime
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.ml.logistic import INTERCEPT_SLOT, fit_logistic
from stockwright.ml.preparation import (
    CategoryEncoding,
    TrainingData,
    scale_numeric_features,
)
from stockwright.ml.wide_logistic import fit_wide_logistic
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import broadcast_limit
from stockwright.sources import files

# Spark ML broadcasts and collects one double per coefficient per iteration, for about 100 iterations.
BYTES_PER_COEFFICIENT = 800
# Compared with fit_wide_logistic, Spark ML also makes several times as many passes and caches rows at 3x the size.
MAX_SPARK_ML_ROWS = 100_000


@dataclass(frozen=True)
class BaselineModel:
    """Logistic regression on scaled numeric features and one-hot encoded categorical features.

    ``coefficients`` covers the numeric features; each category level has a ``coefficient`` in the ``levels`` table.
    ``mean_terms`` holds the unweighted mean of each input column's log-odds term over the training set.
    ``cutoff`` is the last date in the training set.
    """

    intercept: float
    coefficients: list[float]
    scaling: dict[str, dict[str, float]]
    levels: CategoryEncoding
    cutoff: datetime.date
    mean_terms: dict[str, float]

    @classmethod
    def fit(cls, data: TrainingData) -> BaselineModel:
        """Minimise log loss with balanced class weights and an L2 penalty of half the squared coefficients."""
        numeric_cols = data.task.numeric
        coefs_df = _fit_coefficients(data)
        coef_by_slot = dict(
            coefs_df.filter(F.col("slot") < len(numeric_cols)).collect()
        )
        level_coefs_df = data.levels.table.join(
            coefs_df.withColumn("slot", F.col("slot") - len(numeric_cols)), "slot"
        )
        levels = replace(data.levels, table=materialize(level_coefs_df))
        terms = [
            F.avg(value * coef_by_slot[slot])
            for slot, value in enumerate(scale_numeric_features(data.scaling))
        ]
        numeric_means = dict(
            zip(numeric_cols, data.train.select(terms).first(), strict=True)
        )
        return cls(
            intercept=coef_by_slot[INTERCEPT_SLOT],
            coefficients=[coef_by_slot[slot] for slot in range(len(numeric_cols))],
            scaling=data.scaling,
            levels=levels,
            cutoff=data.split.cutoff,
            mean_terms=numeric_means
            | _mean_coefficients(levels, data.split.train_rows),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BaselineModel:
        """Load a saved baseline model from ``path``."""
        metadata = files.read_json(spark, f"{path}/baseline.json")
        levels = CategoryEncoding(
            spark.read.parquet(f"{path}/levels"), **metadata["levels"]
        )
        return cls(
            **metadata
            | {
                "levels": levels,
                "cutoff": datetime.date.fromisoformat(metadata["cutoff"]),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. ``baseline.json`` is written last and marks the save as complete."""
        self.levels.table.write.parquet(f"{path}/levels")
        levels = {"modes": self.levels.modes, "slot_count": self.levels.slot_count}
        files.publish_json(
            spark, f"{path}/baseline.json", vars(self) | {"levels": levels}
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of the positive class."""
        encoded_df, terms = self._terms(rows)
        return encoded_df.select(*rows.columns, self._probability(terms))

    def contributions(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and ``feature``, with its log-odds contribution relative to ``base_value``.

        ``base_value`` is the log-odds of the average training row, so adding a row's contributions gives its log-odds.
        """
        encoded_df, terms = self._terms(rows)
        contributions = [
            F.struct(
                F.lit(name).alias("feature"),
                (term - self.mean_terms[name]).alias("contribution"),
            )
            for name, term in terms.items()
        ]
        base_value = F.lit(self.intercept + sum(self.mean_terms.values())).alias(
            "base_value"
        )
        return encoded_df.select(
            *rows.columns,
            F.inline(F.array(*contributions)),
            base_value,
            self._probability(terms),
        )

    def _terms(self, rows: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``rows`` joined to the categorical coefficients, and the log-odds term for each input column."""
        numeric_features = zip(
            self.scaling,
            scale_numeric_features(self.scaling),
            self.coefficients,
            strict=True,
        )
        terms = {
            name: value * coefficient for name, value, coefficient in numeric_features
        }
        terms |= {
            name: F.coalesce(f"{name}_coefficient", F.lit(0.0))
            for name in self.levels.modes
        }
        return self.levels.encode(rows, "coefficient"), terms

    def _probability(self, terms: dict[str, Column]) -> Column:
        return (1 / (1 + F.exp(-sum(terms.values(), F.lit(self.intercept))))).alias(
            "probability"
        )


def _mean_coefficients(levels: CategoryEncoding, rows: int) -> dict[str, float]:
    """Average each categorical column's coefficient over the training ``rows``, imputing uncounted rows as the mode."""

    def mean_coefficient(name: str, mode: str | None) -> Column:
        count = F.when(F.col("column_name") == name, F.col("count"))
        mode_coef = F.max(
            F.when(count.isNotNull() & (F.col("value") == mode), F.col("coefficient"))
        )
        total = F.sum(count * F.col("coefficient")) + (rows - F.sum(count)) * mode_coef
        return F.coalesce(total / rows, F.lit(0.0)).alias(name)

    mean_exprs = [mean_coefficient(name, mode) for name, mode in levels.modes.items()]
    return levels.table.agg(*mean_exprs).first().asDict() if mean_exprs else {}


def _fit_coefficients(data: TrainingData) -> DataFrame:
    """Fit one ``coefficient`` per ``slot``. Slots cover the intercept, numeric features, then category levels."""
    task = data.task
    rows = data.split.train_rows
    positives = data.split.train_positives
    weight = F.when(F.col(task.label) == 1, rows / (2 * positives)).otherwise(
        rows / (2 * (rows - positives))
    )
    label_and_weight = [F.col(task.label).alias("label"), weight.alias("weight")]
    numeric = scale_numeric_features(data.scaling)
    encoded_df = data.levels.encode(data.train)
    num_features = len(numeric) + data.levels.slot_count
    slots = {name: F.col(f"{name}_slot") + len(numeric) for name in task.categorical}
    is_wide = data.levels.slot_count * BYTES_PER_COEFFICIENT > broadcast_limit(
        encoded_df.sparkSession
    )
    if is_wide or (data.levels.slot_count and rows > MAX_SPARK_ML_ROWS):
        features = dict(zip(data.scaling, numeric, strict=True))
        features |= {
            name: slots[name]
            for name, mode in data.levels.modes.items()
            if mode is not None
        }
        train_df = encoded_df.select(
            *label_and_weight,
            *[column.alias(name) for name, column in features.items()],
        )
        levels_df = data.levels.table.withColumn("slot", F.col("slot") + len(numeric))
        return fit_wide_logistic(train_df, len(numeric), levels_df, rows)
    one_hot_slots = F.array_compact(F.array(*slots.values()))
    train_df = encoded_df.select(
        *label_and_weight,
        F.concat(F.lit(list(range(len(numeric)))), one_hot_slots).alias("slots"),
        F.concat(
            F.array(*numeric), F.array_repeat(F.lit(1.0), F.size(one_hot_slots))
        ).alias("values"),
    )
    return fit_logistic(train_df, num_features)
