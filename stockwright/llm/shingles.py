"""Task-local operations on shingle (word n-gram) sets: MinHash banding and exact blockwise Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from stockwright.llm.banding import Banding
from stockwright.llm.words import HASH_MULTIPLIER, ngram_hashes, mix_hashes, split_words
from stockwright.llm.workers import iter_text_chunks

SHINGLES_PER_PRODUCT = 4096


def build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased word n-grams. Every set is non-empty."""
    shingle_sets = []
    for chunk in iter_text_chunks(texts):
        hashes, sizes = ngram_hashes(split_words(pc.utf8_lower(chunk)), n)
        for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
            text_hashes = np.sort(hashes[end - size : end])
            shingle_sets.append(text_hashes[_run_start_mask(text_hashes)])
    return shingle_sets


def minhash_bands(texts: pa.Array, n: int, banding: Banding) -> dict:
    """Return the 128-bit ``digest``, ``size`` and LSH ``buckets`` (one per band) of each text's shingle set."""
    shingle_sets = build_shingle_sets(texts, n)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    # The hashes are already random, so multiplying by an odd number is enough to get a new random permutation.
    hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
        np.uint32
    ) | np.uint32(1)
    seeds = (
        np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
        * HASH_MULTIPLIER
    )
    multipliers = (mix_hashes(seeds).astype(np.uint32) | np.uint32(1)).reshape(banding)
    offsets = np.cumsum(sizes) - sizes
    permuted = np.empty_like(hashes)
    buckets = np.tile(seeds[: banding.bands], (len(shingle_sets), 1))
    for (band, _), multiplier in np.ndenumerate(multipliers):
        minhashes = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), offsets
        )
        buckets[:, band] = mix_hashes(buckets[:, band] + minhashes)
    return {
        "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "size": sizes,
        "buckets": list(buckets.view(np.int64)),
    }


def compare_blocks(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Match a tile's ``on_left`` texts against the rest, or against each other if ``within_block`` is set.

    Matches are aggregated locally instead of being emitted as pairs. Each matched row is returned with ``doc``,
    ``on_left``, ``links`` (the total ``copies`` of its matches) and ``partner`` (the representative of its connected
    component).
    """
    shingle_sets = build_shingle_sets(tile["text"].combine_chunks(), n)
    on_left = tile["on_left"].to_numpy()
    copies = tile["copies"].to_numpy()
    left = np.flatnonzero(on_left)
    right = left if tile["within_block"][0].as_py() else np.flatnonzero(~on_left)
    adjacency = (
        compute_jaccard_matrix(
            [shingle_sets[row] for row in left], [shingle_sets[row] for row in right]
        )
        >= threshold
    )
    if right is left:
        np.fill_diagonal(adjacency, False)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    representatives = tile["doc"].take(
        _label_components(adjacency, left, right, len(tile))
    )
    return pa.table(
        {
            "doc": tile["doc"],
            "on_left": on_left,
            "links": link_counts,
            "partner": representatives,
        }
    ).filter(link_counts > 0)


def compute_jaccard_matrix(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the left and right sets by multiplying binary incidence matrices."""
    sizes = np.array([len(shingles) for shingles in left + right])
    shingles = np.concatenate(left + right)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles)
    set_indices = set_indices[order]
    shingle_ids = np.cumsum(_run_start_mask(shingles[order])) - 1
    left_counts = np.bincount(shingle_ids, set_indices < len(left))
    on_both_sides = (left_counts > 0) & (left_counts < np.bincount(shingle_ids))
    is_shared = on_both_sides[shingle_ids]
    set_indices = set_indices[is_shared]
    columns = (np.cumsum(on_both_sides) - 1)[shingle_ids[is_shared]]
    intersection_sizes = np.zeros((len(left), len(right)))
    for first_column in range(0, on_both_sides.sum(), SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(
            columns, [first_column, first_column + SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes
    )


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])


def _label_components(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    labels = np.arange(n_rows, dtype=np.int32)
    while True:
        new_labels = labels.copy()
        np.minimum.at(
            new_labels,
            labels[left],
            np.where(adjacency, labels[right], n_rows).min(axis=1, initial=n_rows),
        )
        np.minimum.at(
            new_labels,
            labels[right],
            np.where(adjacency.T, labels[left], n_rows).min(axis=1, initial=n_rows),
        )
        while (new_labels != new_labels[new_labels]).any():
            new_labels = new_labels[new_labels]
        if (new_labels == labels).all():
            return labels
        labels = new_labels
