"""Export the six tables as CSV extracts and verify that they round-trip unchanged."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.session import run_in_parallel
from stockwright.sources import files
from stockwright.sources.csv_files import read_csv, write_csv
from stockwright.sources.extracts import Tables
from stockwright.sources.schemas import EXTRACTS, TableSchema

AUDIT_FILE = "export_audit.json"


class ExportAudit(NamedTuple):
    """Control totals for one exported table. The export matches its source if ``mismatched_rows`` is 0."""

    table_name: str
    rows_written: int
    rows_read: int
    null_cells: int
    text_length: int
    mismatched_rows: int


def export_csv(spark: SparkSession, tables: Tables, folder: str) -> list[ExportAudit]:
    """Write each table to ``<name>.csv`` in a new data folder, then read it back and reconcile it with the source.

    The audit records, ending with a ``total`` entry, are returned and also written to the same folder.
    """

    def export_table(table: TableSchema) -> ExportAudit:
        path = f"{folder}/{table.name}.csv"
        df = tables[table.name].select(table.columns)
        write_csv(df, path)
        return reconcile_export(table, df, read_csv(spark, path, table))

    audits = run_in_parallel(
        spark, [partial(export_table, table) for table in EXTRACTS]
    )
    audits.append(
        ExportAudit(
            "total", *map(sum, zip(*(audit[1:] for audit in audits), strict=True))
        )
    )
    files.write_json(
        spark, f"{folder}/{AUDIT_FILE}", [audit._asdict() for audit in audits]
    )
    return audits


def reconcile_export(
    table: TableSchema, source: DataFrame, exported: DataFrame
) -> ExportAudit:
    """Compare source and exported rows as multisets in a single shuffle, and compute the export's control totals."""
    combined = source.withColumn("is_copy", F.lit(False)).unionByName(
        exported.withColumn("is_copy", F.lit(True))
    )
    counts = combined.groupBy(table.columns).agg(
        F.expr("count_if(NOT is_copy) AS written"), F.expr("count_if(is_copy) AS read")
    )
    null_count = " + ".join(f"int({column} IS NULL)" for column in table.columns)
    text_length = " + ".join(
        f"coalesce(length({name}), 0)"
        for name, dtype in table.types.items()
        if dtype == "string"
    )
    metrics = [
        "written",
        "read",
        f"read * ({null_count})",
        f"read * ({text_length})",
        "abs(written - read)",
    ]
    return ExportAudit(
        table.name,
        *counts.selectExpr(
            *[f"coalesce(sum({metric}), 0)" for metric in metrics]
        ).first(),
    )
