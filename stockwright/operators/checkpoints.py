"""Checkpoint intermediate results to the shared folder so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stockwright.session import new_work_folder, get_shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    # Spark 4.1 cannot plan a union directly over a checkpoint that the query uses twice. A dummy column
    # forces a projection in between.
    return df.withColumn("_spare", F.lit(True)).checkpoint().drop("_spare")


def materialize_columns(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later scans can prune columns. Partitioning is not preserved."""
    folder = new_work_folder(df.sparkSession, "columns")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    ]
    return materialize(df.observe(observation, *aliased_metrics)), list(
        observation.get.values()
    )


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or only those matching ``condition`` if given."""
    materialized_df, (row_count,) = materialize_with_metrics(
        df, F.count("*") if condition is None else F.count_if(condition)
    )
    return materialized_df, row_count
