"""Quality rules with adaptive thresholds per language and source.

A single pass counts each text's words, symbols and repetitions. Quantile sketches of the resulting signals give each
(language, source) group its own outlier thresholds (Tukey fences), set a multiple of the interquartile range (IQR)
beyond its quartiles. These are joined back to evaluate each document. Unlike a percentile cutoff, IQR thresholds reject
nothing from a source that has no outliers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm import sketches
from stockwright.llm.corpus import document_key, text_or_empty
from stockwright.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    ngram_hashes,
    concat_ranges,
    split_words,
)
from stockwright.llm.workers import make_chunked_udf
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup, materialize_with_size
from stockwright.operators.skew import SkewedFrame

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
COUNT_COLUMNS = [*BASE_COUNT_COLUMNS, "n_capital_words", "n_letterless_words"]
QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}


class QualityRule(NamedTuple):
    """An upper bound on the per-word ratio of one of the ``COUNT_COLUMNS``, plus a lower bound if ``both_sides``.

    Most texts have no symbols at all, so the IQR can be zero; ``least_spread`` is the minimum IQR to use.
    """

    name: str
    measure: str
    least_spread: float
    both_sides: bool = False


RULES = (
    QualityRule("word_length", "word_chars", 0.5, both_sides=True),
    QualityRule("symbols", "n_symbols", 0.01),
    QualityRule("duplicate_lines", "n_dup_lines", 0.01),
    QualityRule("capitals", "n_capital_words", 0.02),
    QualityRule("letterless_words", "n_letterless_words", 0.03),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the settings used to compute their thresholds.

    A threshold is ``fence_spreads`` IQRs beyond a quartile, and is widened for texts shorter than their group's
    median because their ratios are noisier. A (language, source) group with fewer than ``min_group_docs`` documents
    falls back to the merged sketches of its language, or of the whole corpus if the language is also too small.
    """

    rules: tuple[QualityRule, ...] = RULES
    fence_spreads: float = 3.0
    min_group_docs: int = 100


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate documents (``doc_id``, ``text``, ``lang``, ``source``) against a quality policy.

    Returns one row per input row: ``doc_id``, the counts from :func:`count_text_features`, ``base_failed`` (fewer than
    10 words, or more than 20% of them repeated), ``failed_rules`` (rules whose thresholds are violated) and ``kept``
    (passes the base check and all rules). The sketches cover all documents that pass the base check.

    Null and empty texts have no words and fail the base check. Long texts are not truncated. A null language or source
    is a regular grouping value. A value equal to a threshold passes. Rows with null or duplicate ids and duplicate rows
    are counted and evaluated individually. Empty input returns no rows, and other columns are ignored.
    """
    return _compute_verdicts(docs, policy).select(
        "key.doc.doc_id", *COUNT_COLUMNS, "base_failed", "failed_rules", "kept"
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns regardless of their names."""
    rejected = lookup(
        _compute_verdicts(docs, policy).filter("NOT kept").select("key").distinct()
    )
    return (
        docs.select(F.struct("*").alias("row"), _verdict_key())
        .join(rejected, "key", "left_anti")
        .select("row.*")
    )


def count_text_features(texts: pa.Array) -> dict:
    """Compute the ``COUNT_COLUMNS`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` characters matching ``SYMBOL_PATTERN``, ``n_dup_lines``
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words in 5-grams repeated within the text.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary)
    return {
        "n_words": words.counts,
        "word_chars": words.totals(lengths),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words),
        "n_capital_words": words.totals(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        "n_letterless_words": words.totals(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    hashes, sizes = ngram_hashes(words, REPEAT_WINDOW)
    hashes += np.repeat(np.arange(len(sizes), dtype=np.uint64) * HASH_MULTIPLIER, sizes)
    order = np.argsort(hashes)
    dup_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = concat_ranges(np.cumsum(words.counts) - words.counts, sizes)[
        order[np.concatenate([dup_idx, dup_idx + 1])]
    ]
    is_repeated = np.zeros(len(words.entries), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(sizes))


def _verdict_key() -> Column:
    """Build a join key from all the fields that determine a verdict: document key, language and source."""
    lang, source = (
        F.col(name).cast("string").alias(name) for name in ("lang", "source")
    )
    return F.struct(
        document_key().alias("doc"), F.struct(lang, source).alias("group")
    ).alias("key")


def _compute_verdicts(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    count_udf = make_chunked_udf(
        docs.sparkSession,
        count_text_features,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    num_words = F.col("n_words")
    stats = F.col("usual")
    features = materialize(
        docs.select(_verdict_key(), count_udf(text_or_empty()).alias("counts")).select(
            "key", "counts.*"
        )
    )
    base_failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    features = features.withColumns(
        {"group": F.col("key.group"), "base_failed": base_failed}
    )
    noise_factor = F.sqrt(
        F.greatest(F.try_divide(stats["n_words"]["median"], num_words), F.lit(1.0))
    )

    def check_rule(rule: QualityRule) -> Column:
        q1 = stats[rule.name]["low"]
        q3 = stats[rule.name]["high"]
        ratio = F.try_divide(rule.measure, num_words)
        margin = (
            policy.fence_spreads
            * noise_factor
            * F.greatest(q3 - q1, F.lit(rule.least_spread))
        )
        return F.when(
            (ratio > q3 + margin) | (F.lit(rule.both_sides) & (ratio < q1 - margin)),
            rule.name,
        )

    failed_rules = F.array_compact(
        F.array(*map(check_rule, policy.rules)).cast("array<string>")
    )
    return (
        SkewedFrame(features, "group")
        .join(
            materialize_with_size(
                _compute_group_quartiles(features.filter("NOT base_failed"), policy)
            ),
            "left",
        )
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _compute_group_quartiles(features: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Return one row per ``group`` with ``usual``, a map from each rule name and ``n_words`` to its quartiles."""
    signals = [
        F.try_divide(rule.measure, "n_words").alias(rule.name) for rule in policy.rules
    ]
    values = features.select("group", "n_words", *signals).unpivot(
        "group", None, "signal", "value"
    )
    group_sketches = materialize(
        sketches.build_quantile_sketches(values, ["group", "signal"], F.col("value"))
    )
    # Wrap the language in a struct to make joins on it null-safe.
    group_sketches = group_sketches.withColumn("language", F.struct("group.lang"))

    def estimate_quartiles(name: str, *keys: str) -> DataFrame:
        estimates = sketches.estimate_quantiles(
            sketches.merge(group_sketches, keys), keys, QUARTILES
        )
        return estimates.select(*keys, F.struct("n", *QUARTILES).alias(name))

    valid_stats = [
        F.when(F.col(f"{name}.n") >= policy.min_group_docs, F.col(name))
        for name in ("own", "of_language")
    ]
    entry = F.struct("signal", F.coalesce(*valid_stats, "of_corpus"))
    return (
        estimate_quartiles("own", "group", "language", "signal")
        .join(
            estimate_quartiles("of_language", "language", "signal"),
            ["language", "signal"],
        )
        .join(F.broadcast(estimate_quartiles("of_corpus", "signal")), "signal")
        .groupBy("group")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("usual"))
    )
