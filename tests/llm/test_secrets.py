"""Test secret detection. All keys, tokens and passwords here are dummy values."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm.randomness import (
    ENCODINGS,
    apply_benjamini_hochberg,
    infer_encoding,
    noncentral_chi2_cdf,
    run_randomness_tests,
)
from stockwright.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.samples import collect_multiset, make_corpus, make_edge_case_rows

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "Token",
    "api_KEY",
    "ſecret",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "AKIA",
    "01234567",
    "abcdef",
    "Z9",
    ".",
]


def random_token(seed, encoding, length):
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


@given(
    st.lists(st.sampled_from(FRAGMENTS + ["01234567"] * 3), max_size=40).map("".join)
)
@settings(max_examples=1000, deadline=None, database=None)
def test_pattern_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    actual = [span[:3] for span in find_secrets(text, 0.05) if span[0] != "random"]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_detects_random_tokens_in_every_encoding(encoding):
    assert infer_encoding(ENCODINGS[encoding]) == encoding
    assert (
        sum(
            bool(find_secrets(f"use {random_token(seed, encoding, 32)}.", 0.05))
            for seed in range(200)
        )
        >= 190
    )


def test_key_span_excludes_path_prefix():
    path = "example.com/api-keys/"
    key = random_token(1, "base62", 32)
    assert [span[:4] for span in find_secrets(path + key, 0.05)] == [
        ("random", len(path), len(path + key), "base62")
    ]


@pytest.mark.parametrize("encoding", ["base62", "base64", "base64url"])
@pytest.mark.parametrize(
    "around",
    [
        "example.com/api-keys/{}",
        "a/b_c-{}_old/x",
        "settings/interests/" * 4 + "{}/notes",
    ],
)
def test_embedded_key_is_fully_covered_by_single_span(encoding, around):
    start = around.index("{}")
    spans_per_text = [
        find_secrets(around.format(random_token(seed, encoding, 32)), 0.05)
        for seed in range(200)
    ]
    assert (
        sum(
            len(spans) == 1 and spans[0][1] <= start and spans[0][2] >= start + 32
            for spans in spans_per_text
        )
        >= 190
    )


@pytest.mark.parametrize(
    "token",
    [
        "AbstractSingletonProxyFactoryBean",
        "donaudampfschifffahrtsgesellschaft",
        "quarterly_report_2024_final_version",
        "usr/local/share/applications/v2",
        "example.com/release-notes/quarterly_report_2024_final_version",
        "docs/api-guide/AbstractSingletonProxyFactoryBean",
        "0123456789ABCDEF0123456789ABCDEF",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "-" * 40,
    ],
)
def test_structured_tokens_are_not_flagged(token):
    assert find_secrets(token, 0.05) == []


def test_randomness_scores_detect_sequential_input_and_are_standardized():
    sequential_scores = run_randomness_tests("0123456789abcdef" * 3, "base16")
    assert (
        sequential_scores.uniformity == 0
        and sequential_scores.runs < -5
        and sequential_scores.serial > 4
    )
    scores = np.array(
        [
            run_randomness_tests(random_token(seed, "base62", 60), "base62")[1:3]
            for seed in range(1000)
        ]
    )
    assert scores.mean(axis=0) == pytest.approx(0, abs=0.15) and scores.std(
        axis=0
    ) == pytest.approx(1, abs=0.1)


def test_noncentral_chi2_cdf_matches_simulation():
    samples = np.random.default_rng(0).noncentral_chisquare(7, 20, 10_000_000)
    for value in (7, 12, 27):
        assert noncentral_chi2_cdf(value, 7, 20) == pytest.approx(
            (samples <= value).mean(), rel=0.02
        )


def test_benjamini_hochberg_applies_step_up_rule_and_weights():
    assert apply_benjamini_hochberg([0.03, 0.9, 0.02], [1, 1, 1], 0.05) == [0, 2]
    assert apply_benjamini_hochberg([0.03, 0.9], [1, 1], 0.05) == []
    assert apply_benjamini_hochberg([0.03, 0.9], [3, 1], 0.05) == [0]


def test_scans_full_text_and_handles_edge_case_rows(spark):
    prefix = f"😀{make_edge_case_rows()[-1][1]} "
    text = f"{prefix}{random_token(1, 'base64', 40)} secret: {random_token(1, 'base16', 40)}"
    offset = len(prefix)
    result_df = scan_secrets(make_corpus(spark, [*make_edge_case_rows(), (907, text)]))
    assert collect_multiset(
        result_df, "doc_id", "spans.kind", "spans.start"
    ) == Counter(
        [(row[0], (), ()) for row in make_edge_case_rows()]
        + [(907, ("random", "assign", "hex"), (offset, offset + 41, offset + 49))]
    )
    assert scan_secrets(make_corpus(spark, [])).isEmpty()
