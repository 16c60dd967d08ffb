"""Turning columns into model inputs. Everything here is learned from training rows only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.ml.split import TimeSplit, is_train, compute_time_split
from stockwright.ml.tasks import PredictionTask
from stockwright.operators.checkpoints import (
    materialize,
    materialize_columns,
    materialize_with_metrics,
)
from stockwright.operators.joins import lookup
from stockwright.operators.medians import exact_medians, value_counts
from stockwright.operators.running import with_row_numbers
from stockwright.session import run_in_parallel
from stockwright.sources.extracts import Tables

# A rank error of 0.01% for sketched quantiles.
QUANTILE_ACCURACY = 10_000
SCALING = ("fill_value", "center", "spread")
# Fitting makes hundreds of passes, so a task should be worth starting and still fit in memory.
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 1_000_000


def fit_numeric_scaling(
    rows: DataFrame, columns: Sequence[str], training: Column
) -> DataFrame:
    """Per ``feature``: the median that fills its nulls, and the mean and deviation that then standardise it.

    ``test_min`` and ``test_max`` show how far the other rows reach on that scale.
    """
    counts = materialize(
        value_counts(rows.withColumn("is_train", training), columns, by=["is_train"])
    )
    one_median_per_column = F.broadcast(exact_medians(counts.filter("is_train")))
    # Moments are taken about the median. That keeps them accurate, and exactly 0 for a constant column.
    return (
        counts.join(one_median_per_column, "column_name", "left")
        .selectExpr(
            "*", "coalesce(median, 0) AS fill_value", "if(is_train, count, 0) AS weight"
        )
        .selectExpr("*", "coalesce(value - fill_value, 0) AS shift")
        .groupBy(F.col("column_name").alias("feature"), "fill_value")
        .agg(
            F.expr("sum(if(value IS NULL, weight, 0)) AS train_nulls"),
            F.expr("sum(weight * shift) / sum(weight) AS mean_shift"),
            F.expr("sum(weight * shift * shift) / sum(weight) AS mean_square"),
            F.expr("min(shift) FILTER (WHERE NOT is_train) AS lowest"),
            F.expr("max(shift) FILTER (WHERE NOT is_train) AS highest"),
        )
        .selectExpr(
            "*",
            "coalesce(nullif(sqrt(mean_square - mean_shift * mean_shift), 0), 1) AS spread",
        )
        .selectExpr(
            "feature",
            "train_nulls",
            "fill_value",
            "fill_value + mean_shift AS center",
            "spread",
            "(lowest - mean_shift) / spread AS test_min",
            "(highest - mean_shift) / spread AS test_max",
        )
    )


def approx_quantiles(rows: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """A sketched quantile of each named column, all in one pass. Dates are given as days since 1970."""
    kinds = dict(rows.dtypes)

    def entry(name: str, quantile: float) -> Column:
        value = (F.unix_date(name) if kinds[name] == "date" else F.col(name)).cast(
            "double"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(quantile).alias("quantile"),
            F.count(name).alias("value_count"),
            F.percentile_approx(value, quantile, QUANTILE_ACCURACY).alias("estimate"),
        )

    return rows.agg(
        F.array(*[entry(*item) for item in quantiles.items()]).alias("entries")
    ).select(F.inline("entries"))


@dataclass(frozen=True)
class CategoryEncoding:
    """The one-hot encoding of some categorical columns.

    Ids have about as many levels as there are suppliers or parts, so the levels stay a distributed ``table``
    (``column_name``, ``value``, training ``count``, ``slot``) and are looked up by joins. ``modes`` holds the
    most frequent value of each column, which stands in for its nulls.
    """

    table: DataFrame
    modes: dict[str, str | None]
    slot_count: int

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> CategoryEncoding:
        """Number the distinct values from 0, column after column and in code point order within each."""
        values = train.unpivot([], list(columns), "column_name", "value").filter(
            "value IS NOT NULL"
        )
        counts = values.groupBy("column_name", "value").count()
        commonest_first = F.struct(-F.col("count"), "value")
        counts, (slot_count, *modes) = materialize_with_metrics(
            counts.withColumn(
                "column_no",
                F.array_position(F.lit(list(columns)), F.col("column_name")),
            ),
            F.count("*"),
            *[
                F.min(F.when(F.col("column_name") == name, commonest_first))["value"]
                for name in columns
            ],
        )
        table = with_row_numbers(
            counts, [], ["column_no", "value"], "slot", first=0
        ).drop("column_no")
        return cls(
            materialize(table), dict(zip(columns, modes, strict=True)), slot_count
        )

    def encode(self, rows: DataFrame, field: str = "slot") -> DataFrame:
        """Add ``<column>_<field>`` from each value's level; null for a value that training never saw."""

        def levels_of(name: str) -> DataFrame:
            own = self.table.filter(F.col("column_name") == name)
            return lookup(
                own.selectExpr("value AS _level", f"{field} AS {name}_{field}")
            )

        for name, mode in self.modes.items():
            rows = rows.join(
                levels_of(name),
                F.coalesce(name, F.lit(mode)) == F.col("_level"),
                "left",
            ).drop("_level")
        return rows


def scale_numeric_features(scaling: Mapping[str, Mapping[str, float]]) -> list[Column]:
    """Each numeric input, filled and standardised by its ``fill_value``, ``center`` and ``spread``."""
    return [
        (F.coalesce(F.col(name).cast("double"), F.lit(by["fill_value"])) - by["center"])
        / by["spread"]
        for name, by in scaling.items()
    ]


@dataclass(frozen=True)
class TrainingData:
    """A task's rows, split by time, with the input preparation that both of its models share."""

    task: PredictionTask
    split: TimeSplit
    train: DataFrame
    test: DataFrame
    scaling: dict[str, dict[str, float]]
    levels: CategoryEncoding

    @classmethod
    def prepare(cls, task: PredictionTask, tables: Tables) -> TrainingData:
        """Build the features once, split them, and fit the preparation. Fails unless both labels train."""
        rows = materialize_columns(task.training_rows(tables))
        split = compute_time_split(rows, task)
        training = is_train(task, split.cutoff)
        if task.max_train_rows and split.train_rows > task.max_train_rows:
            picked = (
                F.pmod(F.xxhash64(*task.key), F.lit(split.train_rows))
                < task.max_train_rows
            )
            rows, (kept, positives) = materialize_with_metrics(
                rows.filter(~training | picked),
                F.count_if(training),
                F.count_if(training & (F.col(task.label) == 1)),
            )
            split = split._replace(train_rows=kept, train_positives=positives)
        if not 0 < split.train_positives < split.train_rows:
            raise ValueError(
                f"Cannot train the {task.name} model: it needs training rows with both labels, "
                f"but {split.train_positives} of {split.train_rows} have {task.label} = 1."
            )
        spread = rows.filter(training).repartition(
            _choose_partition_count(split.train_rows), *task.key
        )
        statistics, levels, train = run_in_parallel(
            rows.sparkSession,
            [
                lambda: fit_numeric_scaling(
                    rows.filter(training), task.numeric, F.lit(True)
                ).collect(),
                lambda: CategoryEncoding.fit(rows.filter(training), task.categorical),
                lambda: materialize(spread.sortWithinPartitions(*task.key)),
            ],
        )
        # The last digits of a sum depend on the order of its terms, and so on the cluster.
        by_name = {
            row.feature: {name: float(f"{row[name]:.11g}") for name in SCALING}
            for row in statistics
        }
        return cls(
            task,
            split,
            train,
            rows.filter(~training),
            {name: by_name[name] for name in task.numeric},
            levels,
        )


def _choose_partition_count(rows: int) -> int:
    """Rows are sampled by partition and place, so the layout follows from the data alone and never from the cluster."""
    return math.ceil(max(math.sqrt(rows / MIN_ROWS_PER_TASK), rows / MAX_ROWS_PER_TASK))
