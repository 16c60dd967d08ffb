"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve their
input columns, including extra columns of any name. Every stage returns empty output for empty input and processes
long texts without truncation; see the operators' docstrings for other edge cases.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import read_corpus_table
from stockwright.llm.decontamination import drop_contaminated
from stockwright.llm.jaccard_join import drop_near_duplicates
from stockwright.llm.line_dedup import remove_duplicate_lines
from stockwright.llm.packing import pack_documents
from stockwright.llm.quality import filter_by_quality
from stockwright.llm.queries import with_checksums
from stockwright.session import new_work_folder
from stockwright.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Rows with null or duplicate ids are evaluated independently, and a null language or source forms its own group.
    """
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences, drop documents left empty as a result, and recompute ``n_chars``.

    Null and empty texts pass through unchanged, duplicate rows get identical edits, and null ids sort last.
    """
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one row, as do all texts that are null or contain no words. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, and rows with null or duplicate ids are evaluated independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its position, ids and checksum.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only the end token.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Results are written under ``output``, or to a new directory in shared storage. Rerunning with the same
    ``output`` resumes the pipeline after the last completed stage.
    """
    output = output or new_work_folder(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if success_marker := files.find_last_match(
            spark, f"{output}/{name}/*/_SUCCESS"
        ):
            stage_dir = success_marker.removesuffix("/_SUCCESS")
        else:
            stage_dir = f"{output}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs
