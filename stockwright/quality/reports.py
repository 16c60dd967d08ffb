"""Detailed data quality reports for diagnosing and fixing raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import union_all
from stockwright.quality.rules import rules_of
from stockwright.sources.extracts import Tables
from stockwright.sources.schemas import EXTRACTS, TableSchema


def rule_violations(extracts: Tables) -> DataFrame:
    """Count the rows that violate each column rule. Each table is scanned once, and no rows are shuffled."""

    def count_violations(table: TableSchema) -> DataFrame:
        count_exprs = ", ".join(
            f"struct('{rule.column}', '{rule.name}', count_if({rule.broken}))"
            for rule in rules_of(table)
        )
        return (
            extracts[table.name]
            .selectExpr(f"array({count_exprs}) AS counts")
            .selectExpr(
                f"'{table.name}' AS table_name",
                "inline(counts) AS (column_name, rule, violations)",
            )
        )

    return union_all(map(count_violations, EXTRACTS)).filter("violations > 0")


def duplicate_keys(extracts: Tables) -> DataFrame:
    """Return duplicate keys, classified as a harmless ``repeat`` if the rows are identical, else a ``conflict``."""

    def find_duplicates(table: TableSchema) -> DataFrame:
        second_key = (
            F.col(table.key[1]).cast("string") if len(table.key) > 1 else F.lit("")
        )
        return (
            extracts[table.name]
            .groupBy(table.columns)
            .count()
            .groupBy(*table.key)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .filter("row_count > 1")
            .select(
                F.lit(table.name).alias("table_name"),
                F.col(table.key[0]).alias("key_1"),
                second_key.alias("key_2"),
                "row_count",
                "distinct_rows",
            )
        )

    return union_all(map(find_duplicates, EXTRACTS)).withColumn(
        "kind", F.expr("if(distinct_rows = 1, 'repeat', 'conflict')")
    )


def orphan_references(extracts: Tables) -> DataFrame:
    """Return foreign keys missing from the master data, with row counts. Keys are aggregated before the anti join."""
    return union_all(
        extracts[table.name]
        .filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count("*").alias("row_count"))
        .join(
            extracts[parent_table.name].selectExpr(
                f"{parent_table.key[0]} AS missing_id"
            ),
            "missing_id",
            "left_anti",
        )
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "missing_id",
            "row_count",
        )
        for table in EXTRACTS
        for column, parent_table in table.foreign_keys.items()
    )
