"""Read raw text files as numbered lines with the ``po_export_lines`` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup
from stockwright.operators.running import with_row_numbers


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream text lines from a landing folder, with source file metadata. Large files are split."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(folder)
        .selectExpr(
            "_metadata.file_modification_time AS landed_at",
            "_metadata.file_name",
            "_metadata.file_block_start",
            "value AS line_text",
        )
    )


def assign_line_numbers(batch_df: DataFrame, first_id: int) -> DataFrame:
    """Add a per-file ``line_no`` and an arrival-ordered ``line_id`` to a :func:`stream_text_files` micro-batch."""
    # Each block is read sequentially by a single task, so the generated IDs preserve line order within it.
    indexed = materialize(batch_df.withColumn("place", F.monotonically_increasing_id()))
    sort_columns = ["landed_at", "file_name", "file_block_start", "place"]
    numbered = materialize(
        with_row_numbers(indexed, [], sort_columns, "line_id", first_id)
    )
    first_line_ids = lookup(
        numbered.groupBy("file_name").agg(F.min("line_id").alias("start"))
    )
    return numbered.join(first_line_ids, "file_name").selectExpr(
        "line_id", "file_name", "int(line_id - start + 1) AS line_no", "line_text"
    )
