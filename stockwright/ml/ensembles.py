"""Conversion of trained trees to Spark ML models for saving and loading."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.ml.boosting import Tree
from stockwright.sources import files

TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


def to_spark_model(
    spark: SparkSession, trees: Sequence[Tree], num_features: int, path: str
) -> GBTClassificationModel:
    """Write trees to a new directory in Spark ML's format and load them, as Spark ML only accepts saved trees."""

    def build_metadata(class_name: str, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        params = {"impurity": "variance", "maxDepth": len(trees[0].levels)}
        return json.dumps(
            header
            | {
                "uid": class_name.split(".")[1],
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    def write_parquet(name: str, rows: list[tuple], ddl: str) -> None:
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.table(list(map(list, zip(*rows, strict=True))), schema=schema)
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/{name}")

    tree_meta = build_metadata("regression.DecisionTreeRegressionModel")
    model_meta = build_metadata(
        "classification.GBTClassificationModel",
        numFeatures=num_features,
        numTrees=len(trees),
    )
    write_parquet(
        "treesMetadata",
        [(i, tree_meta, tree.weight) for i, tree in enumerate(trees)],
        TREE_METADATA_SCHEMA,
    )
    write_parquet(
        "data",
        [(i, node) for i, tree in enumerate(trees) for node in _flatten_subtree(tree)],
        NODE_SCHEMA,
    )
    files.write_text(spark, f"{path}/metadata/part-00000", model_meta)
    return GBTClassificationModel.load(path)


def read_nodes(spark: SparkSession, path: str) -> dict[tuple[int, int], dict]:
    """Collect saved nodes, keyed by ``(tree_id, node_id)``. The count is bounded by model config, not data size."""
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.impurityStats[0] AS weight",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    return {(node["tree"], node["id"]): node for node in nodes_df.toArrow().to_pylist()}


def _flatten_subtree(
    tree: Tree, level: int = 0, position: int = 0, node_id: int = 0
) -> list[dict]:
    """Return a subtree's nodes in preorder, with IDs starting at ``node_id``. Impurities are not recorded."""
    split = tree.levels[level][position] if level < len(tree.levels) else None
    if split is None and level < len(tree.levels):
        return _flatten_subtree(tree, level + 1, 2 * position, node_id)
    row_count, weight, residual = (
        tree.leaves.reshape(3, 1 << level, -1)[:, position].sum(axis=1).tolist()
    )
    left = _flatten_subtree(tree, level + 1, 2 * position, node_id + 1) if split else []
    right = (
        _flatten_subtree(tree, level + 1, 2 * position + 1, node_id + 1 + len(left))
        if split
        else []
    )
    explained_ss = residual**2 / weight
    node = {
        "id": node_id,
        "prediction": residual / weight,
        "impurity": 0.0,
        "impurityStats": [weight, residual, explained_ss],
        "rawCount": round(row_count),
        "gain": (
            (left[0]["impurityStats"][2] + right[0]["impurityStats"][2] - explained_ss)
            / weight
            if split
            else -1.0
        ),
        "leftChild": left[0]["id"] if split else -1,
        "rightChild": right[0]["id"] if split else -1,
        "split": {
            "featureIndex": split.feature if split else -1,
            "leftCategoriesOrThreshold": [split.threshold] if split else [],
            "numCategories": -1,
        },
    }
    return [node, *left, *right]
