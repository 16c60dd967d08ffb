"""Data quality queries for raw extracts and incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.checkpoints import materialize
from stockwright.quality import reports, validation
from stockwright.session import new_work_folder
from stockwright.sources.export_lines import filter_malformed_lines, parse_export_lines
from stockwright.sources.extracts import read_table, read_tables
from stockwright.sources.records import record_type_to_ddl, records_to_dataframe
from stockwright.sources.schemas import PURCHASE_ORDERS


def extract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation issues that would fail a build, and write them to a report."""
    report_path = f"{new_work_folder(spark, 'validation')}/{validation.REPORT_FILE}"
    return records_to_dataframe(
        spark,
        validation.validate(read_tables(spark, folder), report_path),
        record_type_to_ddl(validation.Issue),
    )


def schema_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each column rule."""
    return reports.rule_violations(read_tables(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates from conflicting records."""
    return reports.duplicate_keys(read_tables(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report supplier and part ids that are missing from the master data."""
    return reports.orphan_references(read_tables(spark, folder))


def po_export_parse(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse export lines into typed purchase orders. Malformed lines are also written to a quarantine folder."""
    parsed_df = materialize(
        parse_export_lines(read_table(spark, folder, "po_export_lines"), strict)
    )
    filter_malformed_lines(parsed_df).write.parquet(
        new_work_folder(spark, "malformed-lines")
    )
    return parsed_df.select("line_id", "parse_status", *PURCHASE_ORDERS.columns)
