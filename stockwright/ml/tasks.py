"""Prediction task definitions: the label, features and hyperparameters of each model."""

from __future__ import annotations

import datetime
import inspect
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.ml import delay_features, stockout_features
from stockwright.sources.extracts import Tables


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for the gradient-boosted trees."""

    trees: int
    depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.85
    column_share: float = 0.85
    seed: int = 42
    bins: int = 64
    # Spark's trees do not regularise leaf values, so a minimum leaf size is enforced instead: this many rows,
    # or this fraction of all training rows, whichever is smaller.
    min_leaf_rows: int = 50
    min_leaf_share: float = 0.05
    # Minimum fraction of training rows for a category level to get its own feature, so a column has at most
    # 1 / min_level_share of them. Rarer suppliers and parts are represented by numeric features, such as past performance.
    min_level_share: float = 0.01


@dataclass(frozen=True)
class PredictionTask:
    """A binary classification task. ``features`` builds its labelled rows from the named ``tables``.

    If ``max_train_rows`` is set, both models train on about that many rows, sampled by a hash of the key.
    This also bounds the number of baseline coefficients. All test rows are still evaluated.
    """

    name: str
    tables: tuple[str, ...]
    features: Callable[..., DataFrame] = field(repr=False)
    key: tuple[str, ...]
    date: str
    label: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    boosting: BoostingConfig
    max_train_rows: int | None = None

    def training_rows(self, tables: Tables) -> DataFrame:
        """Return all labelled rows, before the train/test split."""
        return self.features(**{name: tables[name] for name in self.tables})

    def rows_after(self, tables: Tables, cutoff: datetime.date) -> DataFrame:
        """Return the labelled rows after ``cutoff``. The filter is pushed down to ``features`` if it accepts ``after``."""
        if "after" in inspect.signature(self.features).parameters:
            return self.features(
                **{name: tables[name] for name in self.tables}, after=cutoff
            )
        return self.training_rows(tables).filter(F.col(self.date) > cutoff)


DELAY = PredictionTask(
    name="delay",
    tables=("purchase_orders", "parts"),
    features=delay_features.training_features,
    key=("po_id",),
    date="order_date",
    label="delay_flag",
    categorical=("supplier_id", "part_id", "category"),
    numeric=(
        "lead_time_days",
        "quantity",
        "unit_price",
        "month",
        "day_of_week",
        *delay_features.RECORD,
    ),
    boosting=BoostingConfig(trees=350),
)
STOCKOUT = PredictionTask(
    name="stockout",
    tables=("inventory", "parts"),
    features=stockout_features.training_features,
    key=("part_id", "stock_date"),
    date="stock_date",
    label=stockout_features.LABEL,
    categorical=("part_id", "category"),
    numeric=(
        "closing_stock",
        "safety_stock",
        "lead_time_days",
        "demand_avg_7d",
        "demand_std_7d",
        "receipt_avg_14d",
        "days_of_cover",
        "safety_stock_gap",
        "month",
        "day_of_week",
    ),
    boosting=BoostingConfig(trees=300),
)
TASKS = {task.name: task for task in (DELAY, STOCKOUT)}
