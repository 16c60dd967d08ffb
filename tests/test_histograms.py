"""Boosting histograms are exact and take one pass over the rows per column group."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pytest

from stockwright.ml import histograms

WIDTHS = [64, 7, 1, 6, 101]


def random_levels(rng, depth):
    splits = [
        None,
        (1, 3, 3),
        (3, 5, 5),
        (4, 0, 0),
        *((0, low, 63) for low in range(1, 64, 9)),
    ]
    return [
        [splits[index] for index in rng.integers(len(splits), size=1 << level)]
        for level in range(depth)
    ]


def random_block(rng, block_id, rows=203):
    codes = np.array([rng.integers(width, size=rows) for width in WIDTHS], np.uint8)
    return (1, block_id), block_id % 2, codes, rng.normal(size=rows).astype(np.float32)


@pytest.mark.parametrize("depth", [1, 5, 7])
def test_error_totals_match_row_by_row_tree_traversal(monkeypatch, depth):
    monkeypatch.setattr(histograms, "BLOCKS_PER_PASS", 2)
    rng = np.random.default_rng(depth)
    blocks = [random_block(rng, block_id) for block_id in range(5)]
    active_trees = {tree: random_levels(rng, depth - 1 - tree) for tree in range(depth)}
    (totals,) = histograms.error_totals(blocks, [], active_trees, WIDTHS, 1.0)
    for tree, levels in active_trees.items():
        expected = np.zeros_like(totals[tree])
        for _, label, codes, margins in blocks:
            errors = np.rint(
                (1 - np.tanh(margins if label else -margins))
                / 2
                * histograms.ERROR_STEPS
            )
            for row, error in zip(codes.T, errors.astype(int), strict=True):
                node, bins = 0, np.cumsum([0, *WIDTHS[:-1]]) + row
                for splits in levels:
                    node = 2 * node + bool(
                        (split := splits[node])
                        and split[1] <= row[split[0]] <= split[2]
                    )
                expected[0, label, node, bins] += 1
                expected[1, label, node, bins] += error
        assert np.array_equal(totals[tree], expected)


def test_trees_and_low_cardinality_columns_share_passes(monkeypatch):
    rng = np.random.default_rng(1)
    numpy_spy = Mock(wraps=np)
    numpy_spy.configure_mock(
        **{name: getattr(np, name) for name in ("uint8", "uint32", "int64", "intp")}
    )
    monkeypatch.setattr(histograms, "np", numpy_spy)
    active_trees = {tree: random_levels(rng, 4 - tree) for tree in range(5)}
    list(
        histograms.error_totals([random_block(rng, 0)], [], active_trees, WIDTHS, 0.85)
    )
    assert 0 < numpy_spy.bincount.call_count + numpy_spy.add.at.call_count < len(WIDTHS)


def test_millions_of_max_error_rows_in_one_bin_do_not_overflow():
    rows, num_blocks = histograms.BLOCK_ROWS, 70
    block = (1,), 1, np.zeros((1, rows), np.uint8), np.full(rows, -50, np.float32)
    (totals,) = histograms.error_totals([block] * num_blocks, [], {0: []}, [1], 1.0)
    assert totals[0][:, 1, 0, 0].tolist() == [
        rows * num_blocks,
        rows * num_blocks * histograms.ERROR_STEPS,
    ]


def test_subsample_is_drawn_once_per_tree(monkeypatch):
    rng = np.random.default_rng(1)
    block = random_block(rng, 0)
    active_trees = {tree: random_levels(rng, 4 - tree) for tree in range(5)}
    finished_trees = [(random_levels(rng, 5), rng.normal(size=32))]
    (expected,) = histograms.error_totals(
        [block], finished_trees, active_trees, WIDTHS, 0.85
    )
    monkeypatch.setattr(
        np.random, "PCG64", generator_spy := Mock(wraps=np.random.PCG64)
    )
    block = histograms.with_samples(block, finished_trees, range(3), 0.85)
    block = histograms.with_samples(block, [], range(5), 0.85)
    (totals,) = histograms.error_totals([block], [], active_trees, WIDTHS, 0.85)
    assert generator_spy.call_count == 5
    assert all(np.array_equal(totals[tree], expected[tree]) for tree in active_trees)


def test_task_memory_does_not_grow_with_block_count():
    rng = np.random.default_rng(1)
    active_trees = {tree: random_levels(rng, 2 - tree) for tree in range(3)}

    def measure_peak_bytes(num_blocks):
        blocks = (
            random_block(rng, block_id, rows=20_000) for block_id in range(num_blocks)
        )
        tracemalloc.start()
        try:
            list(histograms.error_totals(blocks, [], active_trees, WIDTHS, 0.85))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(60) < 1.5 * measure_peak_bytes(4)
