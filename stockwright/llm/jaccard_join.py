"""N-gram Jaccard similarity self-join using MinHash LSH and exact verification.

1. Hash each text to one bucket per band. Deduplicate texts with identical n-gram sets, keeping the count as a weight.
2. Shuffle the bucket hashes without the texts, and re-read only the texts that share a bucket.
3. Assign each candidate to the *group* of the best-connected text in its buckets, so near-duplicates are shuffled
   together once instead of once per band. Partition the groups into *blocks* of bounded size.
4. Verify each *tile* (a pair of blocks whose texts share buckets) in a task, using the full n-gram sets. The task
   returns link counts and a spanning forest rather than all matching pairs.

Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of one text are all
linked to each other. Links within this *core* of a large group are counted without pairwise comparison, which keeps
the cost linear for large clusters of highly similar texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.banding import choose_banding
from stockwright.llm.components import find_connected_components
from stockwright.llm.corpus import document_key, materialize_to_parquet, text_or_empty
from stockwright.llm.shingles import compare_blocks, minhash_bands
from stockwright.llm.workers import make_chunked_udf
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup, materialize_with_size
from stockwright.operators.skew import SkewedFrame


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are lowercased, split on ASCII whitespace and converted to sets of ``ngram``-word shingles. Two texts are
    linked if their Jaccard similarity is at least ``threshold``. LSH uses up to ``max_hashes`` MinHash values and
    finds pairs at the threshold with probability ``recall``, and more similar pairs with higher probability. The
    block sizes bound memory per task and do not limit the results.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512
    block_shingles: int = 400_000


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents (``doc_id``, ``text``) using a similarity self-join.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in its connected component), ``n_links``
    (the number of other rows directly linked to it) and ``n_copies`` (how many of those have an identical n-gram set).

    A text with fewer than ``ngram`` words forms a single n-gram, so it only matches its duplicates. Null texts and
    texts without words are duplicates of each other. Long texts are never truncated. The threshold is inclusive.
    Every row counts as a document: duplicate rows count as copies, different texts with the same id remain distinct,
    and null ids sort last, so ``class_id`` is null only if every id in the cluster is null. Empty input produces an
    empty result, and extra columns are ignored.
    """
    return _assign_clusters(docs, config).select(
        "doc.doc_id",
        F.col("head.doc_id").alias("class_id"),
        "n_links",
        (F.col("copies") - 1).alias("n_copies"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per :func:`cluster_near_duplicates` cluster, preserving all columns."""
    linked_docs = _assign_clusters(docs, config).filter("n_links > 0")
    key_counts = linked_docs.groupBy(
        "doc", (F.col("doc") == F.col("head")).alias("is_head")
    ).count()
    duplicate_keys = materialize_with_size(
        key_counts.filter("NOT is_head OR count > 1").drop("count")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    deduplicated = keyed_docs.join(duplicate_keys.join_side, "doc", "left_anti")
    if not duplicate_keys.frame.filter("is_head").isEmpty():
        duplicate_heads = keyed_docs.join(
            duplicate_keys.join_side.filter("is_head"), "doc", "left_semi"
        )
        deduplicated = deduplicated.unionByName(duplicate_heads.dropDuplicates(["doc"]))
    return deduplicated.select("row.*")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key (``doc``), cluster root (``head``), ``n_links`` and n-gram set frequency (``copies``)."""
    banding = choose_banding(config.threshold, config.recall, config.max_hashes)
    minhash_fn = partial(minhash_bands, n=config.ngram, banding=banding)
    minhash_udf = make_chunked_udf(
        docs.sparkSession, minhash_fn, "digest binary, size long, buckets array<long>"
    )
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    signatures = materialize_to_parquet(
        texts.select("doc", minhash_udf("text").alias("signed")).select(
            "doc", "signed.*"
        ),
        "signatures",
    )
    agg_exprs = [
        F.min("doc").alias("doc"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    ]
    ngram_sets = materialize_to_parquet(
        signatures.groupBy("digest", "size").agg(*agg_exprs), "distinct-sets"
    )
    members = SkewedFrame(_get_bucket_members(ngram_sets), "bucket")
    candidate_keys = lookup(
        ngram_sets.select("doc", "size", "copies").join(_select_leaders(members), "doc")
    )
    candidates = materialize_to_parquet(
        texts.join(candidate_keys, "doc").dropDuplicates(["doc"]), "candidates"
    )
    edges = materialize(
        _build_similarity_edges(_assign_groups(candidates, config), members, config)
    )
    roots = find_connected_components(edges.select("doc", "partner")).withColumnRenamed(
        "node", "doc"
    )
    clusters = (
        ngram_sets.join(
            lookup(edges.groupBy("doc").agg(F.sum("links").alias("links"))),
            "doc",
            "left",
        )
        .join(roots, "doc", "left")
        .selectExpr(
            "digest",
            "copies",
            "coalesce(root, doc) AS head",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    return (
        SkewedFrame(signatures, "digest")
        .join(materialize_with_size(clusters.filter("n_links > 0")), "left")
        .selectExpr(
            "doc",
            "coalesce(head, doc) AS head",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(copies, 1) AS copies",
        )
    )


def _get_bucket_members(ngram_sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc`` and ``bucket_size`` for buckets with more than one distinct n-gram set."""
    doc_buckets = ngram_sets.select("doc", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return materialize(
        SkewedFrame(doc_buckets, "bucket").join(materialize_with_size(shared_buckets))
    )


def _select_leaders(members: SkewedFrame) -> DataFrame:
    """Select each text's ``leader``: the member of its buckets with the largest total bucket size."""
    scores = lookup(
        members.rows.groupBy("doc").agg(F.sum("bucket_size").alias("reach"))
    )
    leaders = (
        members.rows.join(scores, "doc")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "doc")).alias("best"))
    )
    return (
        members.join(materialize_with_size(leaders))
        .groupBy("doc")
        .agg(F.max("best")["doc"].alias("leader"))
    )


def _assign_groups(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add a ``group`` struct of ``leader`` and ``is_core``. Groups that fit in one block skip core detection."""
    large_groups = materialize_with_size(
        candidates.groupBy("leader").agg(_block_count(config)).filter("blocks > 1")
    )
    if not large_groups.rows:
        return candidates.withColumn(
            "group", F.struct("leader", F.lit(False).alias("is_core"))
        )
    group_members = (
        SkewedFrame(candidates, "leader")
        .join(large_groups)
        .withColumns({"block": _block_id(), "on_left": F.lit(True)})
    )
    leaders = (
        candidates.withColumn("leader", F.col("doc"))
        .join(large_groups.join_side, "leader")
        .withColumns({"block": _explode_block_ids("blocks"), "on_left": F.lit(False)})
    )
    tile_cols = {"tile": F.struct("leader", "block"), "within_block": F.lit(False)}
    tiles = group_members.unionByName(leaders).withColumns(tile_cols)
    core_docs = _verify_tiles(tiles, config.ngram, (1 + config.threshold) / 2).filter(
        "on_left"
    )
    flagged = candidates.join(lookup(core_docs.select("doc", "on_left")), "doc", "left")
    return flagged.withColumn(
        "group", F.struct("leader", F.col("on_left").isNotNull().alias("is_core"))
    ).drop("on_left")


def _build_similarity_edges(
    grouped: DataFrame, members: SkewedFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc``, a connected ``partner`` and a ``links`` count. Each link is counted once per endpoint."""
    agg_exprs = [
        _block_count(config),
        F.sum("copies").alias("group_copies"),
        F.min("doc").alias("first_doc"),
    ]
    grouped = SkewedFrame(grouped, "group").join(
        materialize_with_size(grouped.groupBy("group").agg(*agg_exprs))
    )
    doc_groups = lookup(
        grouped.select(
            "doc", F.col("group").alias("other"), F.col("blocks").alias("other_blocks")
        )
    )
    bucket_groups = materialize_with_size(
        members.rows.join(doc_groups, "doc")
        .select("bucket", "other", "other_blocks")
        .distinct()
    )
    adjacent_groups = lookup(
        members.join(bucket_groups).select("doc", "other", "other_blocks").distinct()
    )
    doc_block = F.struct("group", _block_id().alias("block"))
    other_block = F.struct(
        F.col("other").alias("group"), F.col("other_block").alias("block")
    )
    tiles = (
        grouped.join(adjacent_groups, "doc")
        .filter("group != other OR NOT group.is_core")
        .withColumn("other_block", _explode_block_ids("other_blocks"))
        .withColumn(
            "tile",
            F.struct(
                F.least(doc_block, other_block), F.greatest(doc_block, other_block)
            ),
        )
        .withColumns(
            {
                "on_left": doc_block <= other_block,
                "within_block": doc_block == other_block,
            }
        )
    )
    core_edges = grouped.filter("group.is_core").selectExpr(
        "doc", "first_doc AS partner", "group_copies - copies AS links"
    )
    return (
        _verify_tiles(tiles, config.ngram, config.threshold)
        .drop("on_left")
        .unionByName(core_edges)
    )


def _verify_tiles(tiles: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Apply :func:`compare_blocks` to each ``tile``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return compare_blocks(tile, ngram, threshold)

    key_type = tiles.schema["doc"].dataType.simpleString()
    by_tile = tiles.select(
        "tile", "within_block", "on_left", "doc", "copies", "text"
    ).groupBy("tile")
    return by_tile.applyInArrow(
        verify_tile, f"doc {key_type}, on_left boolean, links long, partner {key_type}"
    )


def _block_count(config: SimilarityConfig) -> Column:
    block_fraction = F.greatest(
        F.col("size") / config.block_shingles, F.lit(1 / config.block_texts)
    )
    return F.least(F.ceil(F.sum(block_fraction)), F.count("*")).alias("blocks")


def _block_id() -> Column:
    return F.pmod(F.xxhash64("doc"), F.col("blocks"))


def _explode_block_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
