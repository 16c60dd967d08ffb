"""Corpus table I/O and the document key shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.session import new_work_folder


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null composite key that sorts by ``doc_id``, nulls last.

    The key includes a text hash to distinguish different texts with the same id, so only duplicate rows share a key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared work directory and read it back.

    Unlike a checkpoint, this supports column pruning, so downstream steps can skip large columns.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
