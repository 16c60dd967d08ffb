"""Test quality counts against a Python reference, sketches against exact quantiles, and per-source thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwright.llm import sketches
from stockwright.llm.quality import (
    BASE_COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
)
from stockwright.llm.queries import quality_verdicts
from stockwright.operators.joins import BROADCAST_LIMIT_SETTING
from stockwright.sources.records import records_to_dataframe
from tests.llm.samples import (
    collect_multiset,
    make_corpus,
    make_edge_case_rows,
    random_text,
)


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def random_text_with_symbols(seed):
    """Generate synthetic text with a symbol appended to every other word."""
    return " ".join(
        word + "#" * (i % 2) for i, word in enumerate(random_text(seed, 60).split())
    )


def test_counts_match_python_reference(spark):
    rng, phrase = random.Random(1), random_text(1, 5)
    rows = make_edge_case_rows() + [
        (1, f"{phrase} {random_text(2, 40)} {phrase}"),
        (2, f"{phrase} {random_text(2, 39)} {phrase}"),
        (3, phrase),
        (4, "a a a a a a"),
        *(
            (10 + length, "".join(rng.choices("aé#   \n\r", k=length)))
            for length in range(200)
        ),
    ]
    quality_df = evaluate_quality(make_corpus(spark, rows))
    assert collect_multiset(
        quality_df, "doc_id", *BASE_COUNT_COLUMNS, "base_failed"
    ) == Counter((row[0], *base_counts(row[1] or "")) for row in rows)
    assert quality_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(1).lognormal(0, 3, 2000) * (np.arange(2000) % 5 > 0)
    rows = [("all", i % 7, value) for i, value in enumerate(values)]
    df = records_to_dataframe(spark, rows, "a string, b int, v double")
    merged_df = sketches.merge(
        sketches.build_quantile_sketches(df, ["a", "b"], F.col("v")), ["a"]
    )
    probabilities = {"zero": 0.1, "low": 0.25, "top": 0.99}
    assert collect_multiset(merged_df) == collect_multiset(
        sketches.build_quantile_sketches(df, ["a"], F.col("v"))
    )
    assert sketches.estimate_quantiles(merged_df, ["a"], probabilities).select(
        *probabilities
    ).first() == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="inverted_cdf"),
        rel=sketches.RELATIVE_ERROR,
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_thresholds_adapt_to_language_and_source(spark, settings, broadcast_limit):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    baseline_rows = [(seed, random_text(seed, 60), "en", "news") for seed in range(500)]
    baseline_rows += [
        (seed, random_text_with_symbols(seed), "en", "code") for seed in range(500, 600)
    ]
    baseline_rows += [
        (seed, random_text_with_symbols(seed), None, f"forum{seed % 9}")
        for seed in range(600, 700)
    ]
    groups = [("en", "news"), ("en", "code"), ("en", "tiny"), (None, None)]
    probe_rows = [
        (1000 + i, random_text_with_symbols(0), *group)
        for i, group in enumerate(groups)
    ]
    rejected_df = evaluate_quality(
        make_corpus(spark, baseline_rows + probe_rows)
    ).filter("NOT kept")
    assert collect_multiset(rejected_df, "doc_id", "failed_rules") == Counter(
        [(1000, ("symbols",)), (1002, ("symbols",))]
    )


def test_filters_rows_with_same_id_independently(spark):
    valid_rows = [
        (seed, random_text(seed, 60)) for seed in range(20)
    ] + make_edge_case_rows()[3:9]
    invalid_rows = [
        (1, "too short"),
        (None, random_text_with_symbols(1)),
        (901, None),
        (902, ""),
    ]
    assert collect_multiset(
        filter_by_quality(make_corpus(spark, valid_rows + invalid_rows))
    ) == collect_multiset(make_corpus(spark, valid_rows))


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_handles_no_data_for_threshold_estimation(spark, rows):
    assert collect_multiset(
        evaluate_quality(make_corpus(spark, rows)), "kept"
    ) == Counter([(False,)] * len(rows))


def test_quality_verdicts_match_labels(spark, small_folder):
    labeled_df = quality_verdicts(spark, small_folder).join(
        spark.read.parquet(f"{small_folder}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        labeled_df.filter("n_words >= 10")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.97 and pass_rate_by_label[0] < 0.05
