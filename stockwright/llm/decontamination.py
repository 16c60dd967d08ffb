"""Benchmark decontamination: detect test questions and answers in a corpus with an Aho-Corasick automaton.

A *window* is an n-gram of ``window`` words from a benchmark item, or the entire item if it is shorter. Each item is
split into non-overlapping half-window *anchors*. Every window contains an anchor, so the automaton only indexes
anchors and its size stays proportional to the benchmark. Each document is scanned once, and each anchor match is
extended in both directions to check for a full window. Document texts are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.corpus import document_key, text_or_empty
from stockwright.llm.workers import make_row_udf
from stockwright.operators.checkpoints import materialize, materialize_with_metrics
from stockwright.operators.joins import lookup, union_all

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

AUTOMATON_TEXT_BYTES = 2 * 1024 * 1024
SPAN_TYPE = "struct<first_word: long, end_word: long, start: long, end: long>"
SCAN_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans array<{SPAN_TYPE}>"
)


def normalize_words(text: str) -> tuple[bytes, ...]:
    """Tokenize text into lowercased words."""
    return tuple(text.encode().translate(NORMALIZATION_TABLE).split())


class BenchmarkMatcher:
    """Matcher for benchmark items. The raw items are broadcast, and the automaton is built lazily once per worker."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self.items, self.window = items, window

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Map each anchor to its length and contexts (surrounding words, minimum match length and item ids)."""
        contexts = defaultdict(lambda: defaultdict(list))
        for item_id, text in self.items:
            if not (words := normalize_words(text)):
                continue
            min_words = min(len(words), self.window)
            anchor_len = (
                min_words if len(words) <= self.window else (self.window + 1) // 2
            )
            for i in range(0, len(words) - anchor_len + 1, anchor_len):
                prefix = words[max(0, i + anchor_len - min_words) : i]
                suffix = words[i + anchor_len : i + min_words]
                contexts[words[i : i + anchor_len]][
                    prefix[::-1], suffix, min_words
                ].append(item_id)
        automaton = ahocorasick.Automaton()
        while contexts:
            anchor, anchor_contexts = contexts.popitem()
            automaton.add_word(
                _join_padded_words(anchor), (len(anchor), list(anchor_contexts.items()))
            )
        automaton.make_automaton()
        return automaton

    def matches(
        self, words: tuple[bytes, ...]
    ) -> Iterator[tuple[int, int, list[str | None]]]:
        """Yield ``(start, end, item_ids)`` word ranges that together cover every matching window."""
        if not len(self.automaton):
            return
        padded_text = _join_padded_words(words)
        prev_offset = 0
        end = 0
        for end_offset, (anchor_len, contexts) in self.automaton.iter(padded_text):
            end = end + padded_text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            start = end - anchor_len
            for (reversed_prefix, suffix, min_words), item_ids in contexts:
                left_len = _common_prefix_length(
                    reversed_prefix,
                    words[max(0, start - len(reversed_prefix)) : start][::-1],
                )
                right_len = _common_prefix_length(
                    suffix, words[end : end + len(suffix)]
                )
                if left_len + anchor_len + right_len >= min_words:
                    yield start - left_len, end + right_len, item_ids

    def scan(self, text: str, other_scans: list[dict] | None = None) -> tuple:
        """Scan one text and return the ``SCAN_SCHEMA`` fields, merged with any results from other automata."""
        words = normalize_words(text)
        hits = set()
        item_ids = set()
        for start, end, matched_ids in self.matches(words):
            hits.add((start, end))
            item_ids.update(matched_ids)
        for other_scan in other_scans or ():
            hits.update(
                (span["first_word"], span["end_word"]) for span in other_scan["spans"]
            )
            item_ids.update(other_scan["item_ids"])
        merged = _merge_hits(hits)
        word_offsets = (
            [match.span() for match in WORD_PATTERN.finditer(text)] if merged else []
        )
        spans = [
            (start, end, word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in merged
        ]
        return (
            len(words),
            sum(end - start for start, end in merged),
            sorted(item_ids - {None}),
            spans,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: float = 5,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Measure the overlap between each document (``doc_id``, ``text``) and the benchmark (``item_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window),
    ``item_ids`` (sorted strings), ``spans`` (matched passages as word ranges and code point offsets into the original
    text, end-exclusive) and ``contaminated`` (at least one word and at least ``min_hit_percent`` of all words match).

    The benchmark size is checked before broadcasting. Above ``automaton_text_bytes`` it is sharded across several
    automata, which costs one scan per shard and gives the same result. An automaton uses about 100 times the memory
    of its input text.

    Null and empty texts have no words. Long texts are never truncated. Duplicate rows and rows with null or duplicate
    ids are evaluated independently. Items without words match nothing, duplicate items count once, and items with a
    null id produce hits but are omitted from ``item_ids``. An empty benchmark produces no hits, empty ``docs`` produce
    an empty result, and extra columns are ignored.
    """
    scanned = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window, automaton_text_bytes
    )
    return scanned.select(
        "row.doc_id", "scan.*", _is_contaminated(min_hit_percent).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: float = 5,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns regardless of name."""
    scanned = _scan_documents(docs, benchmark, window, automaton_text_bytes)
    return scanned.filter(~_is_contaminated(min_hit_percent)).select("row.*")


def _is_contaminated(min_hit_percent: float) -> Column:
    hit_count = F.col("scan.n_hit")
    return (hit_count > 0) & (
        100 * hit_count >= min_hit_percent * F.col("scan.n_words")
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, automaton_text_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct together with its ``scan`` result."""
    spark = docs.sparkSession
    items, (total_bytes,) = materialize_with_metrics(
        benchmark.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        ).distinct(),
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))),
    )
    num_shards = math.ceil((total_bytes or 1) / automaton_text_bytes)

    def scan_shard(shard_id: int, *columns: str) -> Column:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        matcher = spark.sparkContext.broadcast(
            BenchmarkMatcher([tuple(item) for item in shard.collect()], window)
        )
        return make_row_udf(
            spark, lambda *values: matcher.value.scan(*values), SCAN_SCHEMA
        )(*columns).alias("scan")

    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        document_key().alias("doc"),
        text_or_empty().alias("text"),
    )
    if num_shards == 1:
        return keyed_docs.select("row", scan_shard(0, "text"))
    hits = union_all(
        materialize(
            keyed_docs.select("doc", scan_shard(i, "text")).filter("scan.n_hit > 0")
        )
        for i in range(1, num_shards)
    )
    other_scans = lookup(
        hits.groupBy("doc").agg(F.collect_set("scan").alias("other_scans"))
    )
    return keyed_docs.join(other_scans, "doc", "left").select(
        "row", scan_shard(0, "text", "other_scans")
    )


def _join_padded_words(words: tuple[bytes, ...]) -> str:
    """Join words with spaces, pad both ends, and decode as Latin-1 to get one character per byte."""
    return b" ".join((b"", *words, b"")).decode("latin-1")


def _common_prefix_length(
    expected: tuple[bytes, ...], actual: tuple[bytes, ...]
) -> int:
    return next(
        (i for i, word in enumerate(actual) if word != expected[i]), len(actual)
    )


def _merge_hits(hits: set[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
