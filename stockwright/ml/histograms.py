"""Executor-side gradient boosting: assign binned rows to tree nodes and aggregate their errors into histograms.

A block is ``(seed, label, codes, margins)`` and holds rows with the same label. ``codes`` contains bin indices with
shape (columns, rows), and ``margins`` contains half the current log-odds. A tree is a list of levels, each with one
split per node. The split ``(column, low, high)`` sends codes in that range to the right child, and ``None`` sends all
rows to the left. A range is either a single bin or extends to the column's last bin. An optional fifth block element
holds precomputed subsample masks, keyed by tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

BLOCK_ROWS = (1 << 16) - 1
# Errors are quantized to integers so their sums are exact in any order and on any cluster. Each row also adds
# ONE_ROW, which packs the row count and error sum of one pass into the 63 bits of an integer.
ERROR_STEPS = 1 << 21
ERROR_BITS = 42
ONE_ROW = 1 << ERROR_BITS
BLOCKS_PER_PASS = 32
# Maximum node combinations for trees, and bin combinations for columns, that are aggregated together.
JOINT_NODES, JOINT_BINS = 5_000, 64


def assign_nodes(
    codes: np.ndarray, levels: Sequence[list], mask_cache: dict[tuple, np.ndarray]
) -> np.ndarray:
    """Return each row's node index after applying the last level of splits.

    Row sets are stored as bitmasks. ``mask_cache`` holds each split's mask for reuse by other trees on the same codes.
    """
    nodes = np.zeros(codes.shape[1], np.min_scalar_type(1 << len(levels)))
    empty_mask = np.zeros(math.ceil(len(nodes) / 8), np.uint8)
    masks = ~empty_mask[None]
    for depth, splits in enumerate(levels, start=1):
        for column, low, high in {
            split for split in splits if split and split not in mask_cache
        }:
            mask_cache[column, low, high] = np.packbits(
                codes[column] == low if low == high else codes[column] >= low
            )
        right_masks = np.array(
            [mask_cache[split] if split else empty_mask for split in splits]
        )
        right_masks &= masks
        if depth < len(levels):
            masks = np.concatenate([masks ^ right_masks, right_masks], axis=1).reshape(
                2 * len(splits), len(empty_mask)
            )
        nodes += nodes
        nodes += np.unpackbits(np.bitwise_or.reduce(right_masks), count=len(nodes))
    return nodes


def update_margins(
    block: tuple,
    finished: Sequence[tuple[list, np.ndarray]],
    mask_cache: dict | None = None,
) -> tuple:
    """Return the block with the predictions of the ``finished`` trees (levels, leaf values) added to its margins."""
    (seed, label, codes, margins, *_), mask_cache = block, (
        {} if mask_cache is None else mask_cache
    )
    for levels, leaf_values in finished:
        margins = margins + leaf_values.astype(margins.dtype).take(
            assign_nodes(codes, levels, mask_cache)
        )
    return seed, label, codes, margins


def with_samples(
    block: tuple, finished: Sequence[tuple], trees: Sequence[int], row_share: float
) -> tuple:
    """Apply :func:`update_margins` and append subsample masks for the ``trees`` to be grown next."""
    return *update_margins(block, finished), {
        tree: _subsample_mask(block, tree, row_share) for tree in trees
    }


def error_totals(
    blocks: Iterable[tuple],
    finished: Sequence[tuple],
    growing: dict[int, list],
    widths: list[int],
    row_share: float,
) -> Iterator[dict[int, np.ndarray]]:
    """Yield a histogram of each growing tree's sampled rows, indexed by (count or error, label, node, bin)."""
    totals = {
        tree: np.zeros((2, 2, 1 << len(levels), sum(widths)), np.int64)
        for tree, levels in growing.items()
    }
    tree_groups = _group_by_joint_size(
        {tree: (1 << len(levels)) + 1 for tree, levels in growing.items()}, JOINT_NODES
    )

    histograms, block_counts = {}, {0: 0, 1: 0}

    def flush_histograms(label: int) -> None:
        for trees, histogram in zip(tree_groups, histograms.pop(label), strict=True):
            sums = histogram.per_bin()
            for tree, node_ids in zip(
                trees,
                np.unravel_index(histogram.found, list(trees.values())),
                strict=True,
            ):
                node_sums = np.array(
                    [
                        sums[node_ids == node_id].sum(axis=0)
                        for node_id in range(1, trees[tree])
                    ]
                )
                totals[tree][0, label] += node_sums >> ERROR_BITS
                totals[tree][1, label] += node_sums & (ONE_ROW - 1)

    for block in blocks:
        label, mask_cache = block[1], {}
        if label not in histograms:
            histograms[label] = [
                _JointHistogram(math.prod(trees.values()), widths)
                for trees in tree_groups
            ]
        packed_errors = _quantize_errors(update_margins(block, finished, mask_cache))
        for trees, histogram in zip(tree_groups, histograms[label], strict=True):
            histogram.add(
                _encode_joint_nodes(block, trees, growing, row_share, mask_cache),
                block[2],
                packed_errors,
            )
        block_counts[label] += 1
        if block_counts[label] % BLOCKS_PER_PASS == 0:
            flush_histograms(label)
    for label in list(histograms):
        flush_histograms(label)
    yield totals


def add_totals(
    left: dict[int, np.ndarray], right: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Merge two partial results of :func:`error_totals`."""
    return {tree: left[tree] + right[tree] for tree in left}


class _JointHistogram:
    """Accumulates packed errors by joint node and bin incrementally, so blocks need not stay in memory.

    Consecutive trees have similar splits, so few joint nodes occur. Space is allocated only for those in ``found``.
    """

    def __init__(self, num_joint_nodes: int, widths: list[int]) -> None:
        self.widths = widths
        self.stride = max(JOINT_BINS, *widths)
        self.groups = _group_by_joint_size(
            dict(sorted(enumerate(widths), key=lambda entry: entry[1])), JOINT_BINS
        )
        self.found = np.zeros(0, np.intp)
        self.starts = np.full(num_joint_nodes, -1, "int32")
        self.sums = [np.zeros(0, np.int64) for _ in self.groups]

    def add(
        self, joint_nodes: np.ndarray, codes: np.ndarray, packed_errors: np.ndarray
    ) -> None:
        """Add one block's rows to the histogram."""
        starts = self.starts.take(joint_nodes)
        if len(unseen := np.flatnonzero(starts < 0)):
            self._make_room(joint_nodes[unseen])
            starts[unseen] = self.starts.take(joint_nodes[unseen])
        for (first_column, *other_columns), sums in zip(
            self.groups, self.sums, strict=True
        ):
            bins = codes[first_column]
            for column in other_columns:
                bins = bins * self.widths[column] + codes[column]
            np.add.at(sums, (starts + bins).astype(np.intp), packed_errors)

    def per_bin(self) -> np.ndarray:
        """Return the sums by joint node (in ``found`` order) and bin, with bins concatenated in column order."""
        num_nodes, by_column = len(self.found), {}
        for columns, flat in zip(self.groups, self.sums, strict=True):
            sums = flat.reshape(-1, self.stride)[
                :num_nodes, : math.prod(columns.values())
            ].reshape(-1, *columns.values())
            for axis, column in enumerate(columns, start=1):
                by_column[column] = np.einsum(sums, range(sums.ndim), [0, axis])
        return np.concatenate(
            [by_column[column] for column in range(len(self.widths))], axis=1
        )

    def _make_room(self, joint_nodes: np.ndarray) -> None:
        is_new = np.zeros(len(self.starts), bool)
        is_new[joint_nodes] = True
        self.found = np.concatenate([self.found, np.flatnonzero(is_new)])
        self.starts[self.found] = np.arange(len(self.found)) * self.stride
        if (required_size := len(self.found) * self.stride) > len(self.sums[0]):
            padding = np.zeros(
                required_size + len(self.found) // 4 * self.stride - len(self.sums[0]),
                np.int64,
            )
            self.sums = [np.concatenate([sums, padding]) for sums in self.sums]


def _quantize_errors(block: tuple) -> np.ndarray:
    _, label, _, margins = block
    errors = (1 - np.tanh(margins if label else -margins)) / 2
    return np.rint(errors * ERROR_STEPS).astype(np.int64) + ONE_ROW


def _subsample_mask(block: tuple, tree: int, row_share: float) -> np.ndarray:
    """Return a bitmask of the rows sampled to train the tree."""
    seed, _, _, margins, *precomputed = block
    if precomputed and tree in precomputed[0]:
        return precomputed[0][tree]
    draws = (
        np.random.PCG64([*seed, tree]).random_raw(len(margins) // 2 + 1).view(np.uint32)
    )
    return np.packbits(draws[: len(margins)] < round(row_share * 2**32))


def _encode_joint_nodes(
    block: tuple,
    trees: dict[int, int],
    growing: dict,
    row_share: float,
    mask_cache: dict,
) -> np.ndarray:
    """Encode each row's node IDs across all trees as one integer. IDs start at 1; 0 marks an unsampled row."""
    codes = block[2]
    joint_nodes = np.zeros(
        codes.shape[1], np.min_scalar_type(math.prod(trees.values()))
    )
    for tree, size in trees.items():
        sampled = np.unpackbits(
            _subsample_mask(block, tree, row_share), count=len(joint_nodes)
        )
        joint_nodes *= size
        joint_nodes += (assign_nodes(codes, growing[tree], mask_cache) + 1) * sampled
    return joint_nodes


def _group_by_joint_size(sizes: dict[int, int], limit: int) -> list[dict[int, int]]:
    """Group consecutive entries while the product of their sizes stays within ``limit``."""
    groups = []
    for key, size in sizes.items():
        if not groups or math.prod(groups[-1].values()) * size > limit:
            groups.append({})
        groups[-1][key] = size
    return groups
