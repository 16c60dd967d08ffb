"""License detection using MinHash LSH over text windows, verified by exact containment. Uses no Python UDFs.

Templates are split into *chunks* of a few word shingles. Texts are split into sliding windows twice the chunk size with
50% overlap, so a chunk at any position is fully contained in some window. This gives a lower bound on their Jaccard
similarity, and the LSH bands are tuned to collide at that bound. Shingles that appear in no template are dropped from
the windows, which can only increase the similarity and avoids hashing and shuffling nearly all of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.banding import Banding, choose_banding
from stockwright.llm.corpus import document_key, text_or_empty
from stockwright.llm.license_templates import (
    LicenseTemplate,
    generate_standard_templates,
)
from stockwright.operators.checkpoints import materialize, materialize_with_metrics
from stockwright.operators.joins import lookup, materialize_with_size
from stockwright.operators.skew import SkewedFrame
from stockwright.sources.records import records_to_dataframe

SHINGLE_WORDS, PIECE_SIZES = 3, [1, 2, 4, 8, 16]
WORD_PATTERN = r"[\p{L}\p{N}]+"
MATCHES_TYPE = "array<struct<license: string, containment: double, first_word: int, end_word: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[LicenseTemplate] | None = None,
    min_containment: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 256,
) -> DataFrame:
    """Detect the licenses declared in each document (``doc_id``, ``text``), returning one row per input row.

    A template matches if the text contains at least ``min_containment`` of its lowercased three-word shingles. If they
    appear at their original relative positions in one passage, LSH retrieves the template with probability at least
    ``recall``. Returns ``doc_id`` and ``matches``, sorted by license. Each match has ``license``, ``containment`` and
    the word range from ``first_word`` to ``end_word`` (exclusive) that covers the first occurrence of each shingle.

    Related licenses share most of their wording, so a match is dropped if another covers all its shingles and has more
    shingles or a higher containment; exact ties are all kept. Null texts, empty texts and templates shorter than three
    words never match. Long texts are not truncated. Rows with null or duplicate ids and duplicate rows are scanned
    individually. Empty input returns no rows, and other columns are ignored.
    """
    templates = generate_standard_templates() if templates is None else templates
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    catalog = records_to_dataframe(
        docs.sparkSession, template_rows, "template int, license string, text string"
    )
    catalog = materialize(
        catalog.withColumn("words", _extract_words()).select(
            "template", "license", _shingle_hashes()
        )
    )
    min_similarity = F.min(F.expr("least / (3 * size - least)"))
    chunks, (threshold,) = materialize_with_metrics(
        _chunk_templates(catalog, min_containment), min_similarity
    )
    hits = _find_shingle_hits(docs, catalog)
    candidates = _retrieve_candidates(
        hits, chunks, choose_banding(threshold or 0.5, recall, max_hashes)
    )
    matches = _select_best_matches(
        _verify_candidates(candidates, hits, catalog, min_containment)
    )
    rows = hits.filter("place = 0").select("doc").join(lookup(matches), "doc", "left")
    return rows.select(
        "doc.doc_id",
        F.coalesce("matches", F.array().cast(MATCHES_TYPE)).alias("matches"),
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _word_trigrams() -> Column:
    """Return the shingles of the ``words`` column as an array of structs."""
    num_shingles = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    return F.arrays_zip(
        *[F.slice("words", offset + 1, num_shingles) for offset in range(SHINGLE_WORDS)]
    )


def _shingle_hashes() -> Column:
    return F.transform(_word_trigrams(), lambda trigram: F.xxhash64(trigram)).alias(
        "shingles"
    )


def _chunk_templates(catalog: DataFrame, min_containment: float) -> DataFrame:
    """Split templates into chunks, returning ``template``, ``size``, ``shingles`` and ``least``.

    ``least`` is the minimum number of shingles that the best-matching chunk shares with a matching text.
    """
    length = F.size("shingles")
    largest_chunk_size = F.array_max(
        F.filter(F.lit(PIECE_SIZES), lambda size: size <= length)
    )
    sized_templates = catalog.filter(length > 0).select(
        "template", "shingles", largest_chunk_size.alias("size")
    )
    chunk_size = F.col("size")
    num_chunks = F.floor(length / F.col("size")).cast("int")
    missing_per_chunk = F.floor(
        (length - F.ceil(F.round(length * min_containment, 9))) / num_chunks
    )
    chunk = F.array_distinct(
        F.slice("shingles", F.col("piece") * chunk_size + 1, chunk_size)
    )
    min_overlap = F.greatest(F.size(chunk) - missing_per_chunk, F.lit(1))
    exploded = sized_templates.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    return exploded.select(
        "template", "size", chunk.alias("shingles"), min_overlap.alias("least")
    )


def _find_shingle_hits(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``doc``, the 1-based position ``place`` and ``shingle`` for each occurrence of a template shingle.

    Every input row also gets a sentinel row with ``place`` 0.
    """
    template_shingles = lookup(
        catalog.select(F.explode("shingles").alias("shingle")).distinct()
    )
    words = docs.select(document_key().alias("doc"), _extract_words().alias("words"))
    ngrams = words.select(
        "doc",
        F.posexplode(F.array_prepend(_word_trigrams(), F.lit(None))).alias(
            "place", "triple"
        ),
    )
    joined = ngrams.join(
        template_shingles, F.xxhash64("triple") == F.col("shingle"), "left"
    )
    return materialize(
        joined.filter("place = 0 OR shingle IS NOT NULL").select(
            "doc", "place", "shingle"
        )
    )


def _retrieve_candidates(
    hits: DataFrame, chunks: DataFrame, banding: Banding
) -> DataFrame:
    """Return the (``doc``, ``template``) pairs where a document window and a template chunk share an LSH bucket."""
    min_overlaps = chunks.groupBy("size").agg(F.min("least").alias("least"))
    # A window only needs the shingles of the chunks it is compared with.
    chunk_shingles = (
        chunks.select("size", F.explode("shingles").alias("shingle"))
        .distinct()
        .join(min_overlaps, "size")
    )
    window_id = F.floor(F.col("place") / F.col("size"))
    windows = (
        hits.join(lookup(chunk_shingles), "shingle")
        .withColumn("window", F.explode(F.array(window_id - 1, window_id)))
        .groupBy("doc", "size", "least", "window")
        .agg(F.sort_array(F.collect_set("shingle")).alias("shingles"))
        .filter("size(shingles) >= least")
    )
    windows = materialize(windows.select("doc", "size", "shingles"))
    join_keys = ["size", "shingles"]
    lsh_index = lookup(chunks.select("template", _lsh_buckets(banding)).distinct())
    # License notices repeat verbatim, so deduplicate the windows before hashing.
    buckets = (
        windows.select(join_keys).distinct().select(*join_keys, _lsh_buckets(banding))
    )
    templates = materialize_with_size(
        buckets.join(lsh_index, "bucket").select(*join_keys, "template").distinct()
    )
    return (
        SkewedFrame(windows, *join_keys)
        .join(templates)
        .select("doc", "template")
        .distinct()
    )


def _lsh_buckets(banding: Banding) -> Column:
    """Generate one bucket row per band by hashing that band's MinHash values of the ``shingles`` column."""

    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return F.array_min(
                F.transform(
                    "shingles", lambda shingle: F.xxhash64(band, F.lit(row), shingle)
                )
            )

        return F.xxhash64("size", band, *map(minhash, range(banding.rows)))

    return F.explode(
        F.transform(F.sequence(F.lit(1), F.lit(banding.bands)), hash_band)
    ).alias("bucket")


def _verify_candidates(
    candidates: DataFrame, hits: DataFrame, catalog: DataFrame, min_containment: float
) -> DataFrame:
    """Return ``doc`` and a ``match`` struct for candidates whose exact containment is at least ``min_containment``."""
    first_hits = (
        hits.filter("place > 0")
        .groupBy("doc", "shingle")
        .agg(F.min("place").alias("place"))
    )
    doc_hits = first_hits.groupBy("doc").agg(
        F.collect_list(F.struct("shingle", "place")).alias("in_text")
    )
    template_hits = F.filter(
        "in_text", lambda hit: F.array_contains("shingles", hit["shingle"])
    )
    match = F.struct(
        "license",
        (F.size("found") / F.size(F.array_distinct("shingles"))).alias("containment"),
        (F.array_min("found.place") - 1).alias("first_word"),
        (F.array_max("found.place") - 1 + SHINGLE_WORDS).alias("end_word"),
        F.col("found.shingle").alias("shingles"),
    )
    joined = (
        candidates.join(doc_hits, "doc")
        .join(lookup(catalog), "template")
        .withColumn("found", template_hits)
    )
    return joined.select("doc", match.alias("match")).filter(
        F.col("match.containment") >= min_containment
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Drop matches subsumed by a better one, then collect the best per license into ``matches`` for each ``doc``."""

    def rank_key(match: Column) -> Column:
        return F.struct(
            F.size(match["shingles"]).alias("shingles"),
            match["containment"].alias("containment"),
        )

    def is_subsumed(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            is_superset = (
                F.size(F.array_except(match["shingles"], other["shingles"])) == 0
            )
            return is_superset & (rank_key(other) > rank_key(match))

        return F.exists("all", subsumes_match)

    grouped = verified.groupBy("doc").agg(F.collect_list("match").alias("all"))
    filtered = grouped.select(
        "doc",
        F.explode(F.filter("all", lambda match: ~is_subsumed(match))).alias("match"),
    )
    best = filtered.groupBy("doc", "match.license").agg(
        F.max(F.col("match").dropFields("shingles")).alias("best")
    )
    return best.groupBy("doc").agg(
        F.sort_array(F.collect_list("best")).alias("matches")
    )
