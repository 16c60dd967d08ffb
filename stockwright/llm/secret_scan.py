"""Credential detection using three regex patterns and statistical randomness tests on tokens.

Each text is scanned once, independently, with no shuffle.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

from stockwright.llm.corpus import text_or_empty
from stockwright.llm.randomness import (
    apply_benjamini_hochberg,
    infer_encoding,
    run_randomness_tests,
)
from stockwright.llm.workers import make_row_udf

# Patterns for assignments to credential-like names, cloud access key ids, and long hex strings.
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
SECRET_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
PATTERN_KINDS = ("assign", "access", "hex")

# Every access key or hex match is contained in a match of this pattern.
TOKEN_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
# A key embedded in a path or name is only part of a token: a base64, base64url or alphanumeric substring.
MIN_PART_CHARS = 20
TOKEN_PART_PATTERNS = [
    re.compile(f"[A-Za-z0-9{extra_chars}]{{{MIN_PART_CHARS},}}")
    for extra_chars in ("+/", "_-", "")
]
LEADING_WORDS_PATTERN = re.compile(r"(?:[a-z]{3,}[+/_-])*")
SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, encoding: string, p_value: double>>"


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return the ``spans`` of secrets found in each document (``doc_id``, ``text``), one row per input row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. The kinds ``assign``,
    ``access`` and ``hex`` are full regex matches, leftmost and non-overlapping within a kind. The kind ``random`` is a
    token, or a substring delimited by ``/``, ``+``, ``-`` or ``_``, that has at least 20 characters and passes the
    :mod:`randomness` tests; it also reports ``encoding`` and ``p_value``. Overlapping random spans are merged, keeping
    the metadata of the longest, and the merged span is dropped if regex matches already cover it. All candidates in a
    text form one family of tests, with longer ones getting a larger share of the ``false_discovery_rate``.

    Spans are sorted by start, with ties broken by kind in the order above. Null and empty texts have no spans, and
    long texts are not truncated. Rows with null or duplicate ids and duplicate rows are scanned independently. Empty
    input returns no rows, and extra columns are ignored.
    """
    scan_udf = make_row_udf(
        docs.sparkSession,
        lambda text: (find_secrets(text, false_discovery_rate),),
        SPANS_SCHEMA,
    )
    return docs.select("doc_id", scan_udf(text_or_empty())["spans"].alias("spans"))


def find_secrets(text: str, false_discovery_rate: float) -> list[tuple]:
    """Return the secret spans in one text as tuples matching the struct in ``SPANS_SCHEMA``."""
    tokens = list(TOKEN_PATTERN.finditer(text))
    lowercase_bytes = text.encode().lower()
    assignments = (
        ASSIGNMENT_PATTERN.finditer(text)
        if any(keyword in lowercase_bytes for keyword in SECRET_KEYWORDS)
        else ()
    )
    spans = [
        ("assign", *match.span(), None, None)
        for match in assignments
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    ]
    for kind, pattern in (("access", ACCESS_KEY_PATTERN), ("hex", HEX_PATTERN)):
        matches = (
            match for token in tokens for match in pattern.finditer(text, *token.span())
        )
        spans += [(kind, *match.span(), None, None) for match in matches]
    if random_spans := _find_random_spans(tokens, false_discovery_rate):
        coverage_mask = bytearray(len(text))
        for _, start, end, *_ in spans:
            coverage_mask[start:end] = b"\1" * (end - start)
        spans += [
            span for span in random_spans if 0 in coverage_mask[span[1] : span[2]]
        ]
    return sorted(spans, key=lambda span: span[1])


def _find_random_spans(
    tokens: list[re.Match], false_discovery_rate: float
) -> list[tuple]:
    scored_spans = [
        (
            "random",
            start,
            end,
            encoding,
            run_randomness_tests(candidate, encoding).p_value,
        )
        for token in tokens
        for start, end in _get_candidate_spans(token)
        if (encoding := infer_encoding(candidate := token.string[start:end]))
    ]
    weights = [math.sqrt(end - start) for _, start, end, *_ in scored_spans]
    return _merge_spans(
        [
            scored_spans[idx]
            for idx in apply_benjamini_hochberg(
                [span[-1] for span in scored_spans], weights, false_discovery_rate
            )
        ]
    )


def _get_candidate_spans(token: re.Match) -> list[tuple[int, int]]:
    """Return the sorted spans of a token and its parts, trimming leading and trailing plain words from each part."""
    spans = {token.span()}
    for pattern in TOKEN_PART_PATTERNS:
        for part in pattern.finditer(token.string, *token.span()):
            prefix_len, suffix_len = (
                LEADING_WORDS_PATTERN.match(chars).end()
                for chars in (part[0], part[0][::-1])
            )
            if len(part[0]) - prefix_len - suffix_len >= MIN_PART_CHARS:
                spans.add((part.start() + prefix_len, part.end() - suffix_len))
    return sorted(spans)


def _merge_spans(spans: list[tuple]) -> list[tuple]:
    """Merge overlapping spans, keeping the encoding and p-value of the longest. Input must be sorted by start."""
    merged, max_length = [], 0
    for kind, start, end, *metadata in spans:
        if merged and start < merged[-1][2]:
            _, prev_start, prev_end, *prev_metadata = merged.pop()
            merged.append(
                (
                    kind,
                    prev_start,
                    max(prev_end, end),
                    *(metadata if end - start > max_length else prev_metadata),
                )
            )
            max_length = max(max_length, end - start)
        else:
            merged.append((kind, start, end, *metadata))
            max_length = end - start
    return merged
