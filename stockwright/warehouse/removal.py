"""Delete parts with foreign key semantics: cascade to BOM rows, and restrict on order or inventory history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup, union_all
from stockwright.session import run_in_parallel
from stockwright.sources.extracts import Tables
from stockwright.sources.schemas import BOM, DEPENDENT_TABLES, PARTS
from stockwright.sources.store import Store


def remove_parts(
    store: Store, part_removals: DataFrame, tables: Tables | None = None
) -> DataFrame:
    """Delete the requested parts and their bill-of-materials rows, and return the outcome for each requested ID.

    ``outcome`` is ``unknown``, ``blocked`` (referenced by an order or inventory row) or ``deleted``. The job reads
    the stored tables, or ``tables`` if given, and overwrites ``parts`` and ``bom`` with the remaining rows.
    """
    with store.commit() as version:
        tables = tables or {
            table.name: version.read(table.name) for table in (PARTS, *DEPENDENT_TABLES)
        }
        parts, bom = tables[PARTS.name], tables[BOM.name]
        outcomes = materialize(plan_removals(part_removals, tables))
        deleted_ids = lookup(outcomes.filter("outcome = 'deleted'").select("part_id"))
        remaining_bom = bom
        for join_key in BOM.key:
            remaining_bom = remaining_bom.join(
                deleted_ids.toDF(join_key), join_key, "left_anti"
            )
        run_in_parallel(
            store.spark,
            [
                partial(
                    version.replace,
                    PARTS.name,
                    parts.join(deleted_ids, "part_id", "left_anti"),
                ),
                partial(version.replace, BOM.name, remaining_bom.select(bom.columns)),
            ],
        )
    removed_bom_counts = (
        bom.select(F.explode(F.array_distinct(F.array(*BOM.key))).alias("part_id"))
        .join(deleted_ids, "part_id", "left_semi")
        .groupBy("part_id")
        .agg(F.count("*").alias("bom_rows_removed"))
    )
    return outcomes.join(removed_bom_counts, "part_id", "left").fillna(
        0, ["bom_rows_removed"]
    )


def plan_removals(part_removals: DataFrame, tables: Tables) -> DataFrame:
    """Return the outcome for each requested ID as a dry run of :func:`remove_parts`."""
    requested = part_removals.select("part_id").distinct()
    references = union_all(
        tables[table.name].selectExpr(f"{column} AS part_id")
        for table in DEPENDENT_TABLES
        for column, master in table.foreign_keys.items()
        if master is PARTS and table is not BOM
    )
    in_use = (
        references.join(lookup(requested), "part_id", "left_semi")
        .distinct()
        .withColumn("in_use", F.lit(True))
    )
    known_parts = tables[PARTS.name].selectExpr("part_id", "true AS is_known")
    outcome = "CASE WHEN is_known IS NULL THEN 'unknown' WHEN in_use THEN 'blocked' ELSE 'deleted' END AS outcome"
    return (
        requested.join(known_parts, "part_id", "left")
        .join(in_use, "part_id", "left")
        .selectExpr("part_id", outcome)
    )
