"""Lossless reading and writing of UTF-8 CSV files with a header row."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockwright.functions.dates import parse_date_or_null
from stockwright.sources import files
from stockwright.sources.records import records_to_dataframe
from stockwright.sources.schemas import TableSchema

DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
# A multiline CSV file is not splittable and is read by a single task, so limit the file size.
ROWS_PER_FILE = 1_000_000
# Lists the tables whose source files may contain multiline values; defaults to the small free-text tables.
LINE_BREAKS_SETTING = "spark.stockwright.csvLineBreaks"
FREE_TEXT_TABLES = ("suppliers", "parts", "part_removals")
# Free-text feeds grow large, so keep them splittable unless they actually contain a multiline value.
FREE_TEXT_FEEDS = ("stock_movements",)
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
DIALECT_FILE = "_dialect.json"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder, with nulls as empty fields and empty strings as a pair of quotes.

    A sidecar metadata file tells readers whether any value contains a line break.
    """
    string_columns = [f"`{name}`" for name, dtype in df.dtypes if dtype == "string"]
    observation = Observation()
    df.observe(
        observation,
        F.count_if(F.concat_ws("", *string_columns).rlike("[\r\n]")).alias("broken"),
    ).write.options(
        **DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(
        path
    )
    files.write_json(
        df.sparkSession,
        f"{path}/{DIALECT_FILE}",
        {"line_breaks": observation.get["broken"] > 0},
    )


def read_csv(
    spark: SparkSession, path: str, table: TableSchema, line_breaks: bool | None = None
) -> DataFrame:
    """Read the table columns present in a CSV file or folder, matched by header and cast to their declared types.

    Files are split across tasks unless ``line_breaks`` enables multiline mode. If omitted, it is read from the sidecar
    file written by :func:`write_csv`, or else from whether ``spark.stockwright.csvLineBreaks`` lists the table. Without
    that setting, a free-text feed is first scanned in parallel for lines that are not complete records.

    Unparseable dates and numbers become null and are left to the load's validation rules. A record with the wrong
    number of fields raises an error, which is also how an undeclared multiline value surfaces.
    """
    if line_breaks is None:
        line_breaks = _may_contain_line_breaks(spark, path, table)
    # Spark reads an unquoted empty field as nullValue, so a unique sentinel preserves "" as an empty string.
    options = {**DIALECT, "multiLine": line_breaks, "nullValue": uuid.uuid4().hex}
    header = spark.read.options(**options).csv(path).columns
    if not header:
        return records_to_dataframe(spark, [], table.ddl)
    string_schema = StructType([StructField(name, StringType()) for name in header])
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    raw_df = (
        spark.read.schema(string_schema).options(**options, **strict_options).csv(path)
    )
    column_mapping = table.found_in(header)
    return raw_df.select(
        [
            try_cast_field(raw_df[name], table.types[column]).alias(column)
            for column, name in column_mapping.items()
        ]
    )


def try_cast_field(field: Column, dtype: str) -> Column:
    """Cast a string field to the given type, returning null if it cannot be parsed."""
    return parse_date_or_null(field) if dtype == "date" else field.try_cast(dtype)


def _may_contain_line_breaks(
    spark: SparkSession, path: str, table: TableSchema
) -> bool:
    if dialect_path := files.find_last_match(spark, f"{path}/{DIALECT_FILE}"):
        return files.read_json(spark, dialect_path)["line_breaks"]
    if (multiline_tables := spark.conf.get(LINE_BREAKS_SETTING, None)) is not None:
        return table.name in multiline_tables.split(",")
    if table.name in FREE_TEXT_FEEDS:
        return (
            not spark.read.text(path)
            .filter(~F.col("value").rlike(RECORD_PATTERN))
            .isEmpty()
        )
    return table.name in FREE_TEXT_TABLES
