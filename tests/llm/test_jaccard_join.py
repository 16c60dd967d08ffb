"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from stockwright.llm.banding import choose_banding
from stockwright.llm.components import find_connected_components
from stockwright.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from stockwright.llm.shingles import minhash_bands
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING
from stockwright.sources.records import records_to_dataframe
from tests.llm.samples import (
    collect_multiset,
    make_corpus,
    make_edge_case_rows,
    random_text,
)


def brute_force_jaccard_join(rows):
    tokenized_texts = [
        re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").lower()) for row in rows
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    adjacency = [
        {
            i
            for i, b in enumerate(shingle_sets)
            if 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
        }
        for a in shingle_sets
    ]
    for row, shingles, neighbors in zip(rows, shingle_sets, adjacency, strict=True):
        component = neighbors
        while (
            expanded := set().union(*(adjacency[i] for i in component))
        ) != component:
            component = expanded
        cluster_id = min({rows[i][0] for i in component} - {None}, default=None)
        yield row[0], cluster_id, len(neighbors) - 1, shingle_sets.count(shingles) - 1


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicates():
    rng = random.Random(8)
    chain_words = random_text(3, 400).split()
    edited_copies = [
        apply_random_edits(rng, random_text(1, 120), rng.choice([0, 1, 1, 2, 3]))
        for _ in range(120)
    ]
    chain = [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    shared_passage = [
        f"{random_text(2, 60)} {random_text(100 + size, size)}" for size in range(40)
    ]
    threshold_cases = [
        random_text(4, 44),
        random_text(4, 54),
        random_text(5, 43),
        random_text(5, 54),
    ]
    texts = [
        *edited_copies,
        *chain,
        *shared_passage,
        *threshold_cases,
        "two words",
        "Two\nWORDS",
        "two words more",
    ]
    return list(zip(rng.sample(range(900), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("block_texts", "broadcast_limit"), [(512, "1000000"), (16, "0")]
)
def test_clusters_and_neighbor_counts_match_brute_force_across_block_sizes(
    spark, settings, block_texts, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rows = [
        *make_near_duplicates(),
        *make_edge_case_rows(),
        (None, make_edge_case_rows()[-1][1] + " and more"),
    ]
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(block_texts=block_texts)
    )
    assert collect_multiset(clusters_df) == Counter(brute_force_jaccard_join(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    duplicate_rows = [
        (2**62 + 1, rows[-1][1] + " and more"),
        (None, random_text(907, 20)),
    ]
    assert collect_multiset(
        drop_near_duplicates(make_corpus(spark, rows + duplicate_rows))
    ) == collect_multiset(make_corpus(spark, [rows[0], *rows[3:6], *rows[7:]]))


def test_lsh_band_collision_rate_matches_expected_probability():
    banding = choose_banding(0.8, 0.9999, 192)
    assert (
        banding.collision_probability(0.8)
        >= 0.9999
        > banding._replace(rows=7).collision_probability(0.8)
    )
    texts = pa.array(
        [random_text(seed, size) for seed in range(2000) for size in (44, 54)]
    )
    buckets = np.array(minhash_bands(texts, 5, banding)["buckets"])
    collisions = buckets[::2] == buckets[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.01)
        and collisions.any(axis=1).mean() >= 0.999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 10)


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 150)), (500, 500)]
    assert dict(
        find_connected_components(
            records_to_dataframe(spark, edges, "a long, b long")
        ).collect()
    ) == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 150), 999], 100),
    }


def test_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
