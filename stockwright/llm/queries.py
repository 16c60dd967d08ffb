"""Queries that run each corpus operator with its production settings on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import read_corpus_table
from stockwright.llm.decontamination import find_contamination
from stockwright.llm.jaccard_join import cluster_near_duplicates
from stockwright.llm.language import fit_language_model, identify_languages
from stockwright.llm.licenses import scan_licenses
from stockwright.llm.line_dedup import dedup_lines
from stockwright.llm.packing import pack_documents
from stockwright.llm.quality import BASE_COUNT_COLUMNS, evaluate_quality
from stockwright.llm.secret_scan import PATTERN_KINDS, scan_secrets
from stockwright.llm.token_records import read_token_records, write_token_records
from stockwright.llm.url_filter import classify_urls
from stockwright.session import new_work_folder
from stockwright.sources.records import records_to_dataframe

# Static URL rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
LANGUAGE_FOLDS, HELD_OUT_FOLD = 4, 2


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap: the matched word count, a digest of the items, and the spans."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_structs(F.col("spans"), "start", "end").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and its verdict under the thresholds for its language and source."""
    return evaluate_quality(_read_documents(spark, folder)).select(
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_rules(spark: SparkSession) -> DataFrame:
    """Return the static URL rules as a DataFrame."""
    return records_to_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the static rules, falling back to its host's trust and distrust scores."""
    return classify_urls(read_corpus_table(spark, folder, "pages"), url_rules(spark))


def token_record_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token records, then read them back and report each offset, token count and checksum."""
    output = output or new_work_folder(spark, "token-records")
    write_token_records(_read_documents(spark, folder), output)
    return read_token_records(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document, with the highest containment and the matching word spans."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_licenses"),
        F.array_join("matches.license", ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
        _format_structs(F.col("matches"), "license", "first_word", "end_word").alias(
            "word_spans"
        ),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after line deduplication, along with the removed line numbers."""
    return dedup_lines(_read_documents(spark, folder)).select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and neighbor count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of the pattern spans, and all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(
            _format_structs(filter_spans(*PATTERN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
        F.size(filter_spans("random")).cast("long").alias("n_random"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language using a model trained with one of the four folds held out."""
    docs = _read_documents(spark, folder)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    return with_checksums(pack_documents(_read_documents(spark, folder))).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, joining the given fields with colons."""
    return F.array_join(
        F.transform(
            structs, lambda item: F.concat_ws(":", *[item[field] for field in fields])
        ),
        ",",
    )
