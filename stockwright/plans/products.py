"""Queries on the bill of materials (BOM) and on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.analytics import bom, demand, planning
from stockwright.sources.extracts import read_tables


def bom_tree(
    spark: SparkSession, folder: str, root_part_id: str | None = None
) -> DataFrame:
    """Return every BOM path below one part, defaulting to the first root in the catalog."""
    tables = read_tables(spark, folder, "bom", "parts")
    if root_part_id is None:
        root_part_id = bom.get_default_root_id(tables["parts"])
    return bom.bom_tree(**tables, root_part_id=root_part_id)


def bom_tree_nodes(
    spark: SparkSession, folder: str, root_part_id: str | None = None
) -> DataFrame:
    """Return the distinct nodes of one part's BOM tree, labelled for plotting."""
    return bom.get_tree_nodes(bom_tree(spark, folder, root_part_id))


def bom_explosion_all_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the BOM of every parent part into all its paths."""
    return bom.explode_all_boms(**read_tables(spark, folder, "bom", "parts"))


def bom_requirements(
    spark: SparkSession, folder: str, root_part_id: str | None = None
) -> DataFrame:
    """Return the quantity and cost of each component per unit of each product or assembly."""
    return bom.requirements(
        **read_tables(spark, folder, "bom", "parts"), root_part_id=root_part_id
    )


def bom_root_summary(
    spark: SparkSession, folder: str, root_part_id: str | None = None
) -> DataFrame:
    """Return the BOM size, depth and rolled-up cost of each product or assembly."""
    return bom.root_summary(
        **read_tables(spark, folder, "bom", "parts"), root_part_id=root_part_id
    )


def bom_cost_composition(
    spark: SparkSession, folder: str, root_part_id: str | None = None
) -> DataFrame:
    """Return the rolled-up cost by part type, category and name, with subtotals."""
    return bom.cost_composition(
        **read_tables(spark, folder, "bom", "parts"), root_part_id=root_part_id
    )


def bom_dependency_graph(
    spark: SparkSession, folder: str, root_part_id: str | None = None
) -> DataFrame:
    """Return the labelled dependency graph edges for each product or assembly."""
    return bom.dependency_graph(
        **read_tables(spark, folder, "bom", "parts"), root_part_id=root_part_id
    )


def bom_where_used(spark: SparkSession, folder: str) -> DataFrame:
    """Count the assemblies and finished goods that depend on each part."""
    return bom.where_used(**read_tables(spark, folder, "bom", "parts"))


def bom_cycle_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of parts involved in circular dependencies."""
    return bom.find_cyclic_parts(**read_tables(spark, folder, "bom"))


def bom_low_level_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deepest BOM level at which each part is used."""
    return bom.low_level_codes(**read_tables(spark, folder, "bom", "parts"))


def bom_cumulative_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each part's cumulative lead time along its critical path."""
    return bom.cumulative_lead_time(**read_tables(spark, folder, "bom", "parts"))


def product_supplier_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the suppliers that each finished good depends on, least reliable first."""
    return bom.supplier_exposure(
        **read_tables(spark, folder, "bom", "parts", "suppliers", "purchase_orders")
    )


def product_demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily demand per product, with the previous week's mean and standard deviation."""
    return demand.product_demand_windows(**read_tables(spark, folder, "sales_orders"))


def material_demand_from_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the monthly demand for parts from sales orders."""
    return demand.material_demand(
        **read_tables(spark, folder, "sales_orders", "bom", "parts")
    )


def net_material_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantity of each part to make or buy, net of stock and open orders at each BOM level."""
    tables = read_tables(
        spark, folder, "sales_orders", "bom", "parts", "inventory", "purchase_orders"
    )
    return planning.net_requirements(**tables)
