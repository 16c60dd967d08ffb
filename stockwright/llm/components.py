"""Connected components by iterative graph contraction. The iteration count is logarithmic in the graph size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.checkpoints import materialize_with_count
from stockwright.operators.joins import SizedFrame, lookup, materialize_with_size


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected two-column edge list to ``root``, the smallest node in its component.

    Root nodes themselves are omitted. The result is prepared for use as the right side of a join.
    """
    edges = edges.toDF("node", "root")
    roots, (edges, edge_count) = edges.limit(0), _canonicalize_edges(edges)
    while edge_count:
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        roots = _remap_nodes(roots, "root", parents).unionByName(
            parents.frame.select("node", "root")
        )
        edges, edge_count = _canonicalize_edges(
            _remap_nodes(_remap_nodes(edges, "node", parents), "root", parents)
        )
    return lookup(roots)


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Orient edges from larger to smaller node, drop self-loops and duplicates, and return the edges and count."""
    oriented = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    return materialize_with_count(oriented.filter("node != root").distinct())


def _compress_paths(parents: DataFrame) -> SizedFrame:
    """Resolve each node to its root by pointer jumping, doubling the number of hops with each join."""
    current = materialize_with_size(parents)
    while not current.frame.join(
        current.join_side.select(F.col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        current = materialize_with_size(_remap_nodes(current.frame, "root", current))
    return current


def _remap_nodes(df: DataFrame, column: str, parents: SizedFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, leaving unmatched nodes unchanged."""
    targets = parents.join_side.select(
        F.col("node").alias(column), F.col("root").alias("target")
    )
    return (
        df.join(targets, column, "left")
        .withColumn(column, F.coalesce("target", column))
        .select("node", "root")
    )
