"""Gradient-boosted tree model, persisted together with its feature preprocessing."""

from __future__ import annotations

import datetime
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.ml.boosting import grow_trees
from stockwright.ml.bulk_scores import tree_probability
from stockwright.ml.ensembles import to_spark_model, read_nodes
from stockwright.ml.preparation import TrainingData, scale_numeric_features
from stockwright.session import new_work_folder
from stockwright.sources import files


@dataclass(frozen=True)
class TreeFeatures:
    """Feature layout: scaled numeric features, then a one-hot indicator per frequent ``[column, value]`` level."""

    scaling: dict[str, dict[str, float]]
    modes: dict[str, str | None]
    common_levels: list[list[str]]

    @classmethod
    def fit(cls, data: TrainingData) -> TreeFeatures:
        """Select the category levels that are frequent in the training set."""
        frequent = sorted(
            data.levels.table.filter(_is_frequent_level(data))
            .select("slot", "column_name", "value")
            .collect()
        )
        return cls(
            data.scaling,
            data.levels.modes,
            [[column, value] for _, column, value in frequent],
        )

    @property
    def columns(self) -> list[str]:
        """The source column of each feature."""
        return [*self.scaling, *(column for column, _ in self.common_levels)]

    @property
    def names(self) -> list[str]:
        """Feature names: the column name for numeric features and ``column=value`` for indicators."""
        return [
            *self.scaling,
            *(f"{column}={value}" for column, value in self.common_levels),
        ]

    def array(self) -> Column:
        """Assemble the features into an array of non-null doubles."""
        indicators = [
            F.coalesce(column, F.lit(self.modes[column]))
            .eqNullSafe(value)
            .cast("double")
            for column, value in self.common_levels
        ]
        return F.array(*scale_numeric_features(self.scaling), *indicators)

    def compact(self) -> list[Column]:
        """Return the features with each categorical column encoded as a 1-based frequent level index, or 0 if none."""
        columns = [
            scaled.alias(name)
            for name, scaled in zip(
                self.scaling, scale_numeric_features(self.scaling), strict=True
            )
        ]
        for name, mode in self.modes.items():
            levels = F.lit(
                [value for column, value in self.common_levels if column == name]
            ).cast("array<string>")
            columns.append(
                F.coalesce(
                    F.array_position(levels, F.coalesce(name, F.lit(mode))), F.lit(0)
                ).alias(name)
            )
        return columns


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble with its features and training cutoff date. The trees are stored under ``path``.

    ``rare_levels`` (``column_name``, ``value``) lists every training level too infrequent to get its own feature.
    """

    trees: GBTClassificationModel
    inputs: TreeFeatures
    rare_levels: DataFrame
    cutoff: datetime.date
    path: str

    @classmethod
    def fit(cls, data: TrainingData) -> BoostedModel:
        """Train the ensemble on log loss, weighting positive examples to balance the classes."""
        features = TreeFeatures.fit(data)
        split = data.split
        train_df = data.train.select(data.task.label, *features.compact())
        level_counts = [features.columns.count(name) for name in features.modes]
        trees = grow_trees(
            train_df,
            level_counts,
            split.train_rows,
            split.positive_weight,
            data.task.boosting,
        )
        path = new_work_folder(train_df.sparkSession, "model")
        gbt_model = to_spark_model(
            train_df.sparkSession, trees, len(features.names), f"{path}/trees"
        )
        gbt_model = gbt_model.setPredictionCol("").setRawPredictionCol("")
        gbt_model = gbt_model.setFeaturesCol("_inputs").setProbabilityCol(
            "_probabilities"
        )
        rare_levels = data.levels.table.filter(~_is_frequent_level(data)).select(
            "column_name", "value"
        )
        return cls(gbt_model, features, rare_levels, data.split.cutoff, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load a saved model from ``path``."""
        metadata = files.read_json(spark, f"{path}/preparation.json")
        cutoff = datetime.date.fromisoformat(metadata.pop("cutoff"))
        rare_levels = spark.read.schema("column_name string, value string").parquet(
            f"{path}/rare_levels"
        )
        return cls(
            GBTClassificationModel.load(f"{path}/trees"),
            TreeFeatures(**metadata),
            rare_levels,
            cutoff,
            path,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees and their preprocessing metadata to a new directory."""
        self.trees.save(f"{path}/trees")
        self.rare_levels.write.parquet(f"{path}/rare_levels")
        files.write_json(
            spark,
            f"{path}/preparation.json",
            {"cutoff": self.cutoff, **asdict(self.inputs)},
        )

    def level_counts(self) -> dict[str, dict[str, int]]:
        """Count the levels ``kept`` as features and ``dropped`` as rare for each categorical column."""
        dropped = dict(self.rare_levels.groupBy("column_name").count().collect())
        source_cols = self.inputs.columns
        return {
            name: {"kept": source_cols.count(name), "dropped": dropped.get(name, 0)}
            for name in self.inputs.modes
        }

    @cached_property
    def nodes(self) -> dict[tuple[int, int], dict]:
        """All tree nodes, keyed by ``(tree_id, node_id)``."""
        return read_nodes(self.rare_levels.sparkSession, f"{self.path}/trees")

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the positive-class probability as ``output_col``. Rows with nulls or unseen levels are also scored."""
        return df.withColumn(
            output_col,
            tree_probability(self.nodes, self.trees.treeWeights, self.inputs.array()),
        )


def _is_frequent_level(data: TrainingData) -> Column:
    return F.col("count") >= data.task.boosting.min_level_share * data.split.train_rows
