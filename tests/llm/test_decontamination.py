"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    find_contamination,
)
from stockwright.sources.records import records_to_dataframe
from tests.llm.samples import (
    collect_multiset,
    make_corpus,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

QUESTION = random_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Short Änswer!"),
    (3, None),
    (4, "?!"),
    (None, "no id"),
]


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text, items, ngram_size=13):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(len(item), ngram_size)
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        records_to_dataframe(spark, items, "item_id long, text string")
    )


@given(
    st.text("ab .", max_size=80),
    st.lists(st.text("aB  ", max_size=40), max_size=4),
    st.integers(1, 6),
)
@settings(max_examples=400, deadline=None, database=None)
def test_anchor_search_matches_brute_force(text, benchmark_texts, ngram_size):
    items = [(str(i), item) for i, item in enumerate(benchmark_texts)]
    n_words, n_hit, item_ids, _ = BenchmarkMatcher(items, ngram_size).scan(text)
    assert (n_words, n_hit, tuple(item_ids)) == brute_force_contamination(
        text, items, ngram_size
    )[:3]


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 200])
def test_single_and_multiple_automata_match_brute_force(spark, automaton_text_bytes):
    words = QUESTION.split()
    rows = make_edge_case_rows() + [
        (1, QUESTION.upper().replace(" ", ", ")),
        (2, " ".join(words[3:15])),
        (3, f"{random_text(3, 247)} {' '.join(words[17:])}"),
        (4, f"{random_text(3, 248)} {' '.join(words[17:])}"),
        (5, "short änswer, SHORT Änswer; no id"),
        (6, f"x{' '.join(words[:13])}"),
    ]
    result_df = find_contamination(
        make_corpus(spark, rows),
        make_benchmark(spark),
        automaton_text_bytes=automaton_text_bytes,
    )
    expected = Counter(
        (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text, *_ in rows
    )
    assert (
        collect_multiset(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )
    assert {row[0] for row in expected if row[-1]} == {1, 3, 5}


def test_span_offsets_refer_to_original_text():
    text = "😀 ... SHORT --  Änswer?"
    ((_, _, start, end),) = BenchmarkMatcher([("1", "short Änswer")], 13).scan(text)[3]
    assert text[start:end] == "SHORT --  Änswer"


def test_drop_contaminated_preserves_columns_and_evaluates_udf_once(spark):
    clean_df = drop_contaminated(
        make_corpus(spark, [*make_edge_case_rows(), (907, QUESTION)]),
        make_benchmark(spark),
    )
    assert collect_multiset(clean_df) == collect_multiset(
        make_corpus(spark, make_edge_case_rows())
    )
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    assert find_contamination(make_corpus(spark, []), make_benchmark(spark)).isEmpty()
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, QUESTION)]), make_benchmark(spark, [])
        ).count()
        == 1
    )
