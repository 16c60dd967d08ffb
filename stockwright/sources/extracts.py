"""Read tables from a data folder.

A data folder holds each table as ``<name>.parquet`` or ``<name>.csv``, either a file or a folder of files.
The root of a store is also a data folder, so every job can run on either raw extracts or loaded tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.session import run_in_parallel
from stockwright.sources import files
from stockwright.sources.csv_files import read_csv
from stockwright.sources.schemas import EXTRACTS, TABLES, TableSchema
from stockwright.sources.store import REGISTERED_FROM, Store, Version

Tables = Mapping[str, DataFrame]

# Parquet schema inference triggers a Spark job, so cache each path's schema until its fingerprint changes.
_schema_cache: dict[str, tuple[str, StructType]] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared column names and types, without cleaning or filtering rows.

    Columns missing from the source are omitted, so only jobs that need one fail, with an error naming the column.
    """
    return _read(Store(spark, folder).current(), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read the named tables (default: the six extracts). Stored tables are all read from the same commit."""
    names, version = (
        names or tuple(table.name for table in EXTRACTS),
        Store(spark, folder).current(),
    )
    return dict(
        zip(
            names,
            run_in_parallel(spark, [partial(_read, version, name) for name in names]),
            strict=True,
        )
    )


def register_tables(spark: SparkSession, folder: str, *names: str) -> None:
    """Register the named tables (default: the six extracts) as temporary views in this session.

    Parquet files are re-listed on every query, and views of stored tables reflect this session's commits. Call
    :func:`refresh_tables` to pick up CSV changes and commits from other sessions.
    """
    for name in names or [table.name for table in EXTRACTS]:
        path = _find_file_path(spark, folder, name)
        if path is None:
            Store(spark, folder).read(name).createOrReplaceTempView(name)
        elif path.endswith(".csv"):
            read_csv(spark, path, TABLES[name]).createOrReplaceTempView(name)
        else:
            columns = ", ".join(
                _build_cast_exprs(_read_parquet(spark, path), TABLES[name])
            )
            source = f"parquet.`{path.replace('`', '``')}`"
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM {source}"
            )
        spark.conf.set(REGISTERED_FROM.format(table=name), folder.rstrip("/"))


def refresh_tables(spark: SparkSession) -> None:
    """Refresh the temporary views of registered CSV and stored tables."""
    prefix = REGISTERED_FROM.format(table="")
    for conf_key, folder in spark.conf.getAll.items():
        name = conf_key.removeprefix(prefix)
        if (
            name != conf_key
            and not files.exists(spark, f"{folder}/{name}.parquet")
            and files.exists(spark, folder)
        ):
            register_tables(spark, folder, name)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream.

    The schema is inferred from existing files, falling back to the declared schema if there are none.
    """
    table = TABLES[name]
    path = f"{folder}/{name}.parquet"
    has_files = files.exists(spark, path) and files.size(spark, path) > 0
    reader = spark.readStream.schema(
        _read_parquet(spark, path).schema if has_files else table.ddl
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{folder}/{{{name}.parquet}}"
    )
    return _cast_to_schema(stream_df, table)


def table_fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """Return a fingerprint that identifies the table and changes when it is rewritten."""
    path = _find_file_path(spark, folder, name)
    return (
        files.path_fingerprint(spark, path)
        if path
        else str(Store(spark, folder).current().tables.get(name))
    )


def _read(version: Version, name: str) -> DataFrame:
    spark, table = version.spark, TABLES[name]
    path = _find_file_path(spark, version.root, name)
    if path and path.endswith(".csv"):
        return read_csv(spark, path, table)
    return _cast_to_schema(
        _read_parquet(spark, path) if path else version.read(name), table
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    fingerprint = files.path_fingerprint(spark, path)
    if path not in _schema_cache or _schema_cache[path][0] != fingerprint:
        _schema_cache[path] = fingerprint, spark.read.parquet(path).schema
    return spark.read.schema(_schema_cache[path][1]).parquet(path)


def _cast_to_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    return df.selectExpr(*_build_cast_exprs(df, table))


def _build_cast_exprs(df: DataFrame, table: TableSchema) -> list[str]:
    column_mapping = table.found_in(df.columns)
    return [
        f"CAST(`{name}` AS {table.types[column]}) AS {column}"
        for column, name in column_mapping.items()
    ]


def _find_file_path(spark: SparkSession, folder: str, name: str) -> str | None:
    candidates = (f"{folder}/{name}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in candidates if files.exists(spark, path)), None)
