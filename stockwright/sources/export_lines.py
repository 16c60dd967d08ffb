"""Parse purchase orders from raw CSV export lines.

Spark's CSV reader repairs stray quotes and pads short records. Exports are validated against a stricter format,
so that a malformed line is quarantined instead of being loaded with values in the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.sources.csv_files import try_cast_field
from stockwright.sources.schemas import PO_EXPORT_LINES, PURCHASE_ORDERS

OK = "ok"
BAD_DATE = "bad_date"
MALFORMED = "malformed"

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers prevent backtracking on long lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
NUMBER_PATTERNS = {
    "quantity": r"-?[0-9]{1,9}",
    "unit_price": r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?",
}
REQUIRED_DATES = ("order_date", "promised_date")


def _build_line_pattern() -> str:
    def build_field_pattern(column: str) -> str:
        number_pattern = NUMBER_PATTERNS.get(column)
        return (
            f'(?:"(?:{number_pattern})?"|(?:{number_pattern})?)'
            if number_pattern
            else f"(?:{FIELD_PATTERN})"
        )

    return r"\A" + ",".join(map(build_field_pattern, PURCHASE_ORDERS.columns)) + r"\z"


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_export_lines(po_export_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line into a ``parse_status`` and the nine order columns, skipping headers and empty lines.

    A line without exactly nine well-formed fields and valid numbers is ``malformed`` and has null order columns.
    An unparseable date becomes null and marks its line ``bad_date``; with ``strict``, an unparseable order
    or promised date fails the job instead. Supports batch and streaming DataFrames.
    """
    line = F.col("line_text")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    raw_fields_df = (
        po_export_lines.filter((F.col("line_no") != 1) & (line != ""))
        .withColumn("fields", F.when(line.rlike(_build_line_pattern()), fields))
        .withColumns(
            {
                f"{name}_text": _unquote_field(F.col("fields")[index])
                for index, name in enumerate(PURCHASE_ORDERS.columns)
            }
        )
    )
    typed_df = raw_fields_df.withColumns(
        {
            name: try_cast_field(F.col(f"{name}_text"), dtype)
            for name, dtype in PURCHASE_ORDERS.types.items()
        }
    )

    def has_invalid_date(*date_columns: str) -> Column:
        return F.expr(
            " OR ".join(
                f"({column}_text IS NOT NULL AND {column} IS NULL)"
                for column in date_columns
            )
        )

    status = F.when(F.col("fields").isNull(), MALFORMED)
    status = status.when(
        has_invalid_date(*REQUIRED_DATES, "actual_delivery_date"), BAD_DATE
    ).otherwise(OK)
    if strict:
        error_message = F.format_string(
            "Unreadable order or promised date in %s, line %d", "file_name", "line_no"
        )
        typed_df = typed_df.filter(
            F.assert_true(~has_invalid_date(*REQUIRED_DATES), error_message).isNull()
        )
    return typed_df.select(
        *PO_EXPORT_LINES.columns, status.alias("parse_status"), *PURCHASE_ORDERS.columns
    )


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with the file name, line number and text needed to fix them."""
    return parsed_df.filter(F.col("parse_status") == MALFORMED).select(
        PO_EXPORT_LINES.columns
    )
