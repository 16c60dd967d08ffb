"""Test URL rules on hand-written cases and trust propagation against the exact solution. All hosts are fictitious."""

import random
from collections import Counter

import numpy as np
import pytest

from stockwright.llm.queries import url_rules
from stockwright.llm.url_filter import (
    PropagationConfig,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING
from stockwright.sources.records import records_to_dataframe
from tests.llm.samples import collect_multiset, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages(spark, rows):
    return with_conflicting_columns(
        records_to_dataframe(spark, rows, "page_id long, url string, html string")
    )


def make_html_links(*hosts):
    return "".join(f'<a class="x" href="https://{host}/page">' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://Blog.EXAMPLE.org/en/12?x=/es/": (
            "blog.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/es/#top": (
            "example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://a.example.org/ES/": ("a.example.org", "/ES/", "org/", "allow"),
        "https://b.org?next=http://c.com/de/": ("b.org", "", None, "allow"),
        "https://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        "https://d.com:80/de/": ("d.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        (page_id, url, html)
        for url in expected
        for page_id, html in ((None, None), (1, ""), (1, ""))
    ]
    classified_df = classify_urls(make_pages(spark, rows), url_rules(spark))
    assert collect_multiset(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((page_id, *expected[url]) for page_id, url, _ in rows)


def test_links_are_deduplicated_per_page_and_hidden_links_are_ignored(spark):
    html = (
        make_html_links("b.test", "B.test", "a.test")
        + f"<!-- {make_html_links('c.test')} --><script>{make_html_links('c.test')}</script>"
    )
    html += (
        "<p>filler</p>" * 50_000
        + "<a href='/local'><A HREF=//d.test><a data-href='//e.test'>"
    )
    rows = [
        (1, "http://a.test/", html),
        (2, "http://a.test/2", make_html_links("b.test")),
        (3, None, make_html_links("b.test")),
    ]
    assert collect_multiset(extract_host_links(make_pages(spark, rows))) == Counter(
        [("a.test", "b.test", 2), ("a.test", "d.test", 1)]
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good": ["friend"],
        "friend": ["spam"],
        "spam": ["victim"],
        "farm": ["spam"],
    }
    links |= {"feeder": ["farm"], "victim": []}
    rows = [
        (1, f"http://{host}/", make_html_links(*targets))
        for host, targets in links.items()
    ]
    rule_rows = [
        ("good", None, "allow"),
        ("spam", "/", "allow"),
        ("spam", "/", "block"),
        (None, "/", "block"),
    ]
    classified_df = classify_urls(
        make_pages(spark, rows),
        records_to_dataframe(spark, [*rule_rows, ("victim", "/", None)], RULES_SCHEMA),
    )
    assert {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    } == {"spam", "farm", "feeder"}


def test_scores_are_not_diluted_by_large_link_farm(spark):
    doorway_hosts = [f"doorway{i}" for i in range(5000)]
    links = {"hub": doorway_hosts, "spam": []} | dict.fromkeys(doorway_hosts, ["spam"])
    member_hosts = [f"member{i}" for i in range(5000)]
    links |= {"good": member_hosts, "friend": []} | dict.fromkeys(
        member_hosts, ["friend"]
    )
    rows = [
        (1, f"http://{host}/", make_html_links(*targets))
        for host, targets in links.items()
    ]
    rules_df = records_to_dataframe(
        spark, [("good", "/", "allow"), ("spam", "/", "block")], RULES_SCHEMA
    )
    rows_by_host = {
        row.host: row
        for row in classify_urls(make_pages(spark, rows), rules_df).collect()
    }
    assert (
        rows_by_host["hub"].distrust,
        rows_by_host["friend"].trust,
    ) == pytest.approx((0.85**2, 0.85**2))
    assert rows_by_host["hub"].verdict == "block"


def test_total_error_is_bounded_for_link_farm_with_reciprocal_links(spark):
    doorway_hosts = [f"doorway{i}" for i in range(3000)]
    edges = [
        (*endpoints, 1)
        for host in doorway_hosts
        for endpoints in ((host, "spam"), ("spam", host))
    ]
    links_df = records_to_dataframe(
        spark, edges, "source string, target string, weight long"
    )
    seeds_df = records_to_dataframe(
        spark, [("spam", 0.0, 1.0)], "host string, trust double, distrust double"
    )
    total_distrust = sum(
        row.distrust for row in propagate_trust(links_df, seeds_df).collect()
    )
    assert total_distrust == pytest.approx(1 / (1 - 0.85), abs=0.006)


def test_scores_match_exact_pagerank_with_broadcast_disabled(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: "0"})
    rng = random.Random(3)
    num_hosts = 12
    damping = 0.4
    weights = np.array(
        [
            [rng.choice([0, 0, 0, 1, 5]) * (a != b) for b in range(num_hosts)]
            for a in range(num_hosts)
        ]
    )
    edges = [
        (str(a), str(b), int(weight))
        for (a, b), weight in np.ndenumerate(weights)
        if weight
    ]
    links_df = records_to_dataframe(
        spark, edges, "source string, target string, weight long"
    )
    seeds_df = records_to_dataframe(
        spark,
        [("0", 1.0, 0.0), ("1", 0.0, 1.0)],
        "host string, trust double, distrust double",
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(
            links_df, seeds_df, PropagationConfig(damping, tolerance=1e-4)
        ).collect()
    }
    for seed_host, (score_column, matrix) in enumerate(
        [("trust", weights), ("distrust", weights.T)]
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            np.eye(num_hosts)[seed_host],
        )
        assert [
            scores[host][score_column] for host in range(num_hosts)
        ] == pytest.approx(expected, abs=1e-3)


def test_empty_tables(spark):
    assert classify_urls(
        make_pages(spark, []), records_to_dataframe(spark, [], RULES_SCHEMA)
    ).isEmpty()
