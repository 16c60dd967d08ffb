"""Test line deduplication against a brute-force search over all sequences of consecutive lines."""

import random
from collections import Counter

import pytest

from stockwright.llm.line_dedup import dedup_lines, remove_duplicate_lines
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.samples import (
    collect_multiset,
    make_corpus,
    make_edge_case_rows,
    random_text,
)


def brute_force_line_dedup(rows, min_lines, min_chars):
    first_occurrence_ends = {}
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_lines = [
            (i, line)
            for i, raw_line in enumerate(lines)
            if (line := raw_line.replace("\r", "").strip(" "))
        ]
        for start in range(len(nonblank_lines)):
            for end in range(start + 1, len(nonblank_lines) + 1):
                indices, run = zip(*nonblank_lines[start:end], strict=True)
                meets_min_length = (
                    len(run) >= min_lines or len("\n".join(run)) >= min_chars
                )
                if meets_min_length and first_occurrence_ends.setdefault(
                    run, (doc_id, indices[-1])
                ) < (doc_id, indices[0]):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), tuple(sorted(removed_indices))


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "broadcast_limit"), [(3, 100, "1000000"), (5, 130, "0")]
)
def test_winnowing_matches_brute_force(
    spark, settings, min_lines, min_chars, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c",
        "d",
        "e",
        "é" * 49,
        "f" * 50,
        "g" * 99,
        "h" * 100,
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))))
        for doc_id in rng.sample(range(500), 80)
    ]
    rows.append((600, "\n".join("z" * 12)))
    deduped_df = dedup_lines(make_corpus(spark, rows), min_lines, min_chars)
    assert collect_multiset(deduped_df, "doc_id", "text", "removed_lines") == Counter(
        brute_force_line_dedup(rows, min_lines, min_chars)
    )


def test_keeps_frequent_passage_only_in_first_document(spark):
    passage = random_text(0, 51)
    rows = [
        (doc_id, f"own {doc_id}\n{passage}\nshort footer {doc_id}")
        for doc_id in range(3000)
    ]
    assert collect_multiset(
        dedup_lines(make_corpus(spark, rows)).selectExpr("doc_id > 0", "removed_lines")
    ) == {
        (False, ()): 1,
        (True, (1,)): 2999,
    }


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_keeps_frequent_short_line_only_in_first_document(
    spark, settings, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    boilerplate_rows = [
        (doc_id, f"own {doc_id}\n\n footer\r\nend {doc_id}") for doc_id in range(99)
    ] + [(99, "footer")]
    # One below the document frequency threshold; repeated lines and duplicate rows must not count towards it.
    below_threshold_rows = [
        (doc_id, f"aside\nown {doc_id}\naside") for doc_id in range(100, 199)
    ] * 2
    cleaned_rows = [
        (doc_id, f"own {doc_id}\n\nend {doc_id}") for doc_id in range(1, 99)
    ]
    deduped_df = remove_duplicate_lines(
        make_corpus(spark, boilerplate_rows + below_threshold_rows)
    )
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [boilerplate_rows[0], *cleaned_rows, *below_threshold_rows]
    )


def test_deduplicates_document_with_many_lines(spark):
    passage = "\n".join(map(str, range(100_000)))
    deduped_df = dedup_lines(make_corpus(spark, [(1, f"{passage}\n{passage}")]))
    assert collect_multiset(deduped_df, "text", "n_lines") == {(passage, 200_000): 1}


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    long_text = make_edge_case_rows()[-1][1]
    duplicate_rows = [(None, f"{long_text}\nnew end"), (2**62 + 1, f"\n{long_text}\n")]
    deduped_df = remove_duplicate_lines(
        make_corpus(spark, make_edge_case_rows() + duplicate_rows)
    )
    assert collect_multiset(deduped_df.drop("n_chars")) == collect_multiset(
        make_corpus(spark, [*make_edge_case_rows(), (None, "new end")]).drop("n_chars")
    )


def test_empty_table(spark):
    assert dedup_lines(make_corpus(spark, [])).isEmpty()
