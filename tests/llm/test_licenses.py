"""Test license detection against brute-force shingle containment for every text and template pair."""

import random
import re
from collections import Counter

import pytest

from stockwright.llm.license_templates import (
    LicenseTemplate,
    generate_standard_templates,
)
from stockwright.llm.licenses import scan_licenses
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.samples import (
    collect_multiset,
    make_corpus,
    make_edge_case_rows,
    random_text,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def test_distinguishes_each_standard_template_from_similar_licenses(spark):
    templates = list(generate_standard_templates())
    rows = [
        (i, f"{random_text(i, i)}\n{text} {random_text(0, 9)}")
        for i, (_, text) in enumerate(templates)
    ]
    multi_license_text = f"{make_edge_case_rows()[-1][1]} RELEASED under\n * the MIT license. All rights reserved"
    result_df = scan_licenses(
        make_corpus(
            spark,
            rows
            + make_edge_case_rows()
            + [
                (907, multi_license_text),
                (None, multi_license_text),
                (None, multi_license_text),
            ],
        )
    )
    assert collect_multiset(result_df, "doc_id", "matches.license") == Counter(
        [(i, (template.license,)) for i, template in enumerate(templates)]
        + [(row[0], ()) for row in make_edge_case_rows()]
        + [(doc_id, ("All-Rights-Reserved", "MIT")) for doc_id in (907, None, None)]
    )


@pytest.mark.parametrize("broadcast_limit", ["10000000", "0"])
def test_scan_matches_brute_force_on_concatenated_templates_with_edits(
    spark, settings, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rng = random.Random(5)
    templates = [
        LicenseTemplate(f"T{size}", random_text(size, size))
        for size in (2, 3, 7, 12, 20, 33, 70, 200)
    ]
    rows = []
    for doc_id in range(300):
        words = " ".join(template.text for template in rng.sample(templates, 3)).split()
        rows.append(
            (
                doc_id,
                " ".join("edit" if rng.random() < 0.06 else word for word in words),
            )
        )
    containment_scores = (
        (
            doc_id,
            name,
            len(shingles(text) & shingles(template_text))
            / len(shingles(template_text)),
        )
        for doc_id, text in rows
        for name, template_text in templates[1:]
    )
    expected = Counter(match for match in containment_scores if match[2] >= 0.8)
    actual = scan_licenses(
        make_corpus(spark, [*rows, (-1, f"a b {templates[3].text} c")]), templates
    )
    actual = collect_multiset(actual.selectExpr("doc_id", "inline(matches)"))
    assert actual.pop((-1, "T12", 1.0, 2, 14)) == 1
    assert (
        Counter(match[:3] for match in actual.elements()) == expected
        and 300 < len(expected) < 700
    )


def test_empty_tables(spark):
    assert scan_licenses(make_corpus(spark, []), []).isEmpty()
