"""Word splitting and word n-gram hashing for batches of texts, using NumPy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order, with each word's ``vocabulary`` index and source text index."""

    vocabulary: pa.Array
    entries: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum values over each text's words, given one number or flag per vocabulary entry."""
        values = vocab_values.to_numpy(zero_copy_only=False)[self.entries]
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with their source text indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    words, text_indices = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes. The mapping is bijective, so it introduces no collisions."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


def ngram_hashes(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word n-gram in text order, and the number of hashes per text.

    A text with fewer than ``n`` words, including an empty one, produces a single hash of all its words.
    """
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Pad each text with n trailing zeros so that no window crosses into the next text.
    padded = np.zeros(len(words.entries) + n * (len(words.counts) + 1), np.uint64)
    padded[np.arange(len(words.entries)) + n * words.owners] = word_hashes[
        words.entries
    ]
    rolling_hashes = np.zeros(len(padded) - n, np.uint64)
    for shift in range(n):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift - n]
    ngram_counts = np.maximum(words.counts - n + 1, 1)
    padded_lengths = words.counts + n
    return (
        mix_hashes(
            rolling_hashes[
                concat_ranges(np.cumsum(padded_lengths) - padded_lengths, ngram_counts)
            ]
        ),
        ngram_counts,
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
