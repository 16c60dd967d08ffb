"""Multi-level bill of materials (BOM) explosion and rollups.

A path runs from a root to a known part. It may pass through ids missing from the item master, and never revisits
an id, so traversal terminates on cycles. A part reached by multiple paths is counted once per path. Given a
``root_part_id``, a rollup returns only that root's rows and processes only the edges reachable from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.analytics.suppliers import delivery_record
from stockwright.functions.arithmetic import (
    MONEY_TYPE,
    QUANTITY_TYPE,
    extended_cost,
    sum_money,
)
from stockwright.functions.scientific import rounded, scientific, total
from stockwright.functions.terms import IS_PRODUCT, IS_ROOT
from stockwright.operators import paths, topology
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup, materialize_with_size
from stockwright.operators.partitions import repartition_evenly
from stockwright.operators.running import with_row_numbers
from stockwright.operators.skew import SkewedFrame

PATH_SEPARATOR = " -> "
PATH_COST = rounded(MONEY_TYPE, "quantity", scientific("unit_cost"))
# Path bundles compress well, so shuffle size is a poor estimate of the memory needed to aggregate them.
MIN_BUNDLES_PER_TASK = 20_000
MAX_BUNDLES_PER_TASK = 200_000


def get_valid_edges(bom: DataFrame, root_part_id: str | None = None) -> DataFrame:
    """Return distinct BOM edges with their maximum quantity, excluding self-loops and non-positive quantities."""
    edges = (
        _filter_valid_rows(bom)
        if root_part_id is None
        else topology.links_below(_filter_valid_rows(bom), root_part_id)
    )
    return materialize(
        edges.groupBy("parent", "child").agg(F.max("quantity").alias("quantity"))
    )


def get_default_root_id(parts: DataFrame) -> str | None:
    """Return the smallest product or assembly id, used when no root is specified."""
    return parts.filter(IS_ROOT).agg(F.min("part_id")).first()[0]


def bom_tree(bom: DataFrame, parts: DataFrame, root_part_id: str) -> DataFrame:
    """Explode a root's BOM into one row per path, with cumulative quantity and cost per unit of the root."""
    return _add_part_details(
        paths.paths_from(_filter_valid_rows(bom), root_part_id), parts
    )


def get_tree_nodes(tree: DataFrame) -> DataFrame:
    """Return the distinct parts of a :func:`bom_tree`, labelled as in :func:`dependency_graph`."""
    return tree.groupBy("root_part_id", "part_id", _part_label()).agg(
        F.min("level").alias("min_level"), F.count("*").alias("path_count")
    )


def explode_all_boms(bom: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the :func:`bom_tree` of every id that has children."""
    return _add_part_details(paths.all_paths(get_valid_edges(bom)), parts)


def requirements(
    bom: DataFrame, parts: DataFrame, root_part_id: str | None = None
) -> DataFrame:
    """Compute each part's total quantity and cost per unit of each root, summed over all paths between them."""
    totals = (
        _rename_path_endpoints(paths.path_totals(get_valid_edges(bom, root_part_id)))
        .groupBy("root_part_id", "part_id")
        .agg(
            F.sum("paths").alias("path_count"),
            F.min("level").alias("min_level"),
            F.max("level").alias("max_level"),
            F.collect_list("quantity").alias("total_quantity"),
        )
        .withColumn("total_quantity", F.expr(total("total_quantity")))
        .withColumn("total_quantity", F.expr(rounded(QUANTITY_TYPE, "total_quantity")))
    )
    total_cost = extended_cost("total_quantity").alias("total_cost")
    priced_totals = _join_parts(
        _filter_by_roots(totals, parts, root_part_id),
        parts.select("part_id", "unit_cost"),
    )
    return priced_totals.select(*totals.columns, total_cost)


def root_summary(
    bom: DataFrame, parts: DataFrame, root_part_id: str | None = None
) -> DataFrame:
    """Summarize the size, depth and cost of each root's BOM, with zeros for roots that have no components.

    ``rollup_cost_all_levels`` includes both subassemblies and their components. ``leaf_cost`` includes only
    leaf parts, which avoids double counting.
    """
    edges = get_valid_edges(bom, root_part_id)
    roots = _select_roots(parts, root_part_id)
    parent_parts = edges.selectExpr("parent AS part_id", "true AS is_made").distinct()
    totals = (
        _aggregate_path_costs(
            edges,
            parts.select("part_id", "unit_cost").join(parent_parts, "part_id", "left"),
            roots,
        )
        .groupBy("root_part_id")
        .agg(
            F.sum("paths").alias("component_rows"),
            F.count("*").alias("distinct_parts"),
            F.max("level").alias("max_depth"),
            sum_money(F.col("cost")).alias("rollup_cost_all_levels"),
            sum_money(F.expr("if(is_made, NULL, cost)")).alias("leaf_cost"),
        )
    )
    zero_filled = [
        F.coalesce(name, F.lit(0).cast(dtype)).alias(name)
        for name, dtype in totals.dtypes[1:]
    ]
    return roots.join(totals, "root_part_id", "left").select(
        "root_part_id", *zero_filled
    )


def cost_composition(
    bom: DataFrame, parts: DataFrame, root_part_id: str | None = None
) -> DataFrame:
    """Compute each root's total cost (depth 0) and subtotals by part type (1), category (2) and name (3)."""
    dimensions = ["part_type", "category", "part_name"]
    grouping_sets = [
        ["root_part_id", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    depth = sum(1 - F.grouping(dimension) for dimension in dimensions).cast("int")
    edges = get_valid_edges(bom, root_part_id)
    priced_parts = parts.select("part_id", "unit_cost", *dimensions)
    return (
        _aggregate_path_costs(edges, priced_parts, _select_roots(parts, root_part_id))
        .groupingSets(grouping_sets, "root_part_id", *dimensions)
        .agg(
            depth.alias("depth"),
            F.sum("paths").alias("path_count"),
            sum_money(F.col("cost")).alias("cost"),
        )
        .select("root_part_id", "depth", *dimensions, "path_count", "cost")
    )


def dependency_graph(
    bom: DataFrame, parts: DataFrame, root_part_id: str | None = None
) -> DataFrame:
    """Return the distinct edges of each root's BOM, with labels that are safe to quote in a graph description."""
    edges = (
        _rename_path_endpoints(
            paths.paths_by_last_link(get_valid_edges(bom, root_part_id))
        )
        .groupBy("root_part_id", F.col("via").alias("parent_part_id"), "part_id")
        .agg(F.sum("paths").alias("path_count"), F.min("level").alias("min_level"))
    )
    named_edges = _join_parts(
        _filter_by_roots(edges, parts, root_part_id),
        parts.select("part_id", "part_name"),
    )
    return named_edges.select(
        "root_part_id",
        "parent_part_id",
        "part_id",
        _part_label(),
        "path_count",
        "min_level",
    )


def where_used(bom: DataFrame, parts: DataFrame) -> DataFrame:
    """Count each part's direct parents, its ancestors, and the finished goods that use it at any depth."""
    products = parts.filter(IS_PRODUCT).selectExpr(
        "part_id AS source", "true AS is_product"
    )
    usage = (
        paths.distances(get_valid_edges(bom))
        .join(products, "source", "left")
        .groupBy(F.col("target").alias("part_id"))
        .agg(
            F.count_if(F.col("level") == 1).alias("direct_parents"),
            F.count("*").alias("ancestor_count"),
            F.count("is_product").alias("product_count"),
            F.min(F.when(F.col("is_product"), F.col("level"))).alias(
                "nearest_product_level"
            ),
        )
    )
    count_columns = ["direct_parents", "ancestor_count", "product_count"]
    return (
        parts.select("part_id").join(usage, "part_id", "left").fillna(0, count_columns)
    )


def find_cyclic_parts(bom: DataFrame) -> DataFrame:
    """Return the ids on BOM cycles, excluding self-loops, grouped by strongly connected component."""
    return topology.cycle_groups(get_valid_edges(bom)).toDF(
        "part_id", "cycle_group", "group_size"
    )


def low_level_codes(bom: DataFrame, parts: DataFrame) -> DataFrame:
    """Return each part's deepest BOM level, which determines the processing order in material planning.

    Parts on or downstream of a cycle get a null code and are flagged ``cycle_affected``.
    """
    depths = topology.depths(get_valid_edges(bom))
    return parts.join(depths, F.col("part_id") == F.col("id"), "left").selectExpr(
        "part_id",
        "if(id IS NULL, 0, depth) AS low_level_code",
        "id IS NOT NULL AND depth IS NULL AS cycle_affected",
    )


def cumulative_lead_time(bom: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute each part's critical-path lead time in days, assuming no stock. Null or negative lead times count as 0."""
    lead_times = parts.selectExpr(
        "part_id", "greatest(lead_time_days, 0) AS own_lead_days"
    )
    weighted_edges = (
        get_valid_edges(bom)
        .join(lead_times.toDF("child", "weight"), "child", "left")
        .fillna(0, ["weight"])
    )
    critical_paths = topology.heaviest_chains(
        weighted_edges.select("parent", "child", "weight")
    ).toDF("part_id", "wait")
    return lead_times.join(critical_paths, "part_id", "left").selectExpr(
        "part_id",
        "own_lead_days",
        "own_lead_days + coalesce(wait, 0) AS cumulative_lead_days",
    )


def product_components(bom: DataFrame, parts: DataFrame) -> DataFrame:
    """Return one row per finished good (``product_id``) and descendant ``part_id``, with its minimum ``level``."""
    descendants = paths.distances(
        get_valid_edges(bom), sources=parts.filter(IS_PRODUCT).select("part_id")
    )
    return descendants.selectExpr("source AS product_id", "target AS part_id", "level")


def supplier_exposure(
    bom: DataFrame, parts: DataFrame, suppliers: DataFrame, purchase_orders: DataFrame
) -> DataFrame:
    """Rank each finished good's component suppliers by ascending on-time rate, with unrated suppliers last."""
    on_time_rates = delivery_record(suppliers, purchase_orders).select(
        "supplier_id", "on_time_rate_pct"
    )
    supplier_rates = materialize_with_size(
        suppliers.select("supplier_id").join(on_time_rates, "supplier_id", "left")
    )
    product_suppliers = (
        _join_parts(
            product_components(bom, parts), parts.select("part_id", "supplier_id")
        )
        .groupBy("product_id", "supplier_id")
        .agg(
            F.count("*").alias("components_supplied"),
            F.min("level").alias("nearest_level"),
        )
    )
    exposure = SkewedFrame(product_suppliers, "supplier_id").join(supplier_rates)
    exposure = materialize(exposure.withColumn("unrated", F.isnull("on_time_rate_pct")))
    ranked = with_row_numbers(
        exposure,
        ["product_id"],
        ["unrated", "on_time_rate_pct", "supplier_id"],
        "risk_rank",
    )
    measures = ["components_supplied", "nearest_level", "on_time_rate_pct"]
    return ranked.select(
        "product_id", "supplier_id", *measures, F.col("risk_rank").cast("int")
    )


def _filter_valid_rows(bom: DataFrame) -> DataFrame:
    valid_rows = bom.filter("parent_part_id <> child_part_id AND quantity_required > 0")
    return valid_rows.selectExpr(
        "parent_part_id AS parent",
        "child_part_id AS child",
        "quantity_required AS quantity",
    )


def _join_parts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Inner join rows to parts on ``part_id``, handling skew from widely used parts such as fasteners."""
    return SkewedFrame(rows, "part_id").join(materialize_with_size(parts))


def _add_part_details(bom_paths: DataFrame, parts: DataFrame) -> DataFrame:
    return bom_paths.join(parts, F.col("target") == F.col("part_id")).select(
        F.col("source").alias("root_part_id"),
        "part_id",
        "part_name",
        "part_type",
        "category",
        "level",
        F.expr(rounded(QUANTITY_TYPE, "quantity")).alias("cumulative_quantity"),
        F.expr(PATH_COST).alias("cumulative_cost"),
        F.concat_ws(PATH_SEPARATOR, "source", "visited").alias("dependency_path"),
    )


def _part_label() -> Column:
    return F.replace("part_name", F.lit('"'), F.lit("'")).alias("part_label")


def _rename_path_endpoints(bom_paths: DataFrame) -> DataFrame:
    return bom_paths.withColumnsRenamed({"source": "root_part_id", "target": "part_id"})


def _select_roots(parts: DataFrame, root_part_id: str | None) -> DataFrame:
    roots = parts.filter(IS_ROOT).selectExpr("part_id AS root_part_id")
    return (
        roots
        if root_part_id is None
        else roots.filter(F.col("root_part_id") == root_part_id)
    )


def _filter_by_roots(
    rows: DataFrame, parts: DataFrame, root_part_id: str | None
) -> DataFrame:
    return rows.join(_select_roots(parts, root_part_id), "root_part_id", "left_semi")


def _aggregate_path_costs(
    links: DataFrame, priced_parts: DataFrame, roots: DataFrame
) -> DataFrame:
    """Aggregate the number of ``paths``, maximum ``level`` and total ``cost`` per root and priced descendant part.

    Each path's cost is rounded to cents before summing.
    """
    bom_paths = _rename_path_endpoints(paths.paths_by_quantity(links))
    bundles = _join_parts(bom_paths, priced_parts).join(
        lookup(roots), "root_part_id", "left_semi"
    )
    # Repartition, since partitioning by part alone is skewed by widely used parts such as fasteners.
    return (
        repartition_evenly(
            bundles,
            ["root_part_id", "part_id"],
            bom_paths.count(),
            MIN_BUNDLES_PER_TASK,
            MAX_BUNDLES_PER_TASK,
        )
        .groupBy("root_part_id", *priced_parts.columns)
        .agg(
            F.sum("paths").alias("paths"),
            F.max("level").alias("level"),
            F.sum(F.expr(PATH_COST) * F.col("paths")).alias("cost"),
        )
    )
