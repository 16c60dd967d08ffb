"""Batch tokenization of individual words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

WORDS_PER_CALL = 500
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A plain word consists of Latin-1 letters (unaffected by Unicode normalisation) and optional trailing punctuation.
LETTERS, MARKS = "".join(filter(str.isalpha, map(chr, range(256)))), '.,;:!?")#$%&*'
PLAIN_WORD_PATTERN = rf"\A[{LETTERS}]+[{MARKS}]*\z"
PLAIN_WORD_PROBES = pa.array(
    [LETTERS + MARKS, *LETTERS, *(f"Word{mark}" for mark in MARKS)]
)


class WordEncoder:
    """Encodes each word as the tokenizer would encode it in isolation.

    Normalisation and pre-tokenization dominate a tokenizer's runtime. If an initial check confirms that it treats plain
    words as lowercased letters followed by punctuation, those words take a fast path directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model_only = Tokenizer(tokenizer.model)
        self.model_only.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        end_of_word_ids = [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
        self.closing_ids = np.array(end_of_word_ids, np.uint32)
        self.has_shortcut = bool(end_of_word_ids) and self._plain_ids(
            PLAIN_WORD_PROBES
        ) == self._any_ids(PLAIN_WORD_PROBES)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word."""
        if not self.has_shortcut:
            return self._any_ids(words)
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.concat_arrays(
            [
                self._any_ids(words.filter(~is_plain)),
                self._plain_ids(words.filter(is_plain)),
            ]
        )
        return encoded.take(
            np.where(
                is_plain, (~is_plain).sum() + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )

    def _any_ids(self, words: pa.Array) -> pa.Array:
        encoded = [pa.array([], TOKEN_IDS_TYPE)]
        for batch in _batch_words(words):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            encoded.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
            )
        return pa.concat_arrays(encoded)

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        letters = pc.ascii_rtrim(words, MARKS)
        punctuation = pc.utf8_ltrim(words, LETTERS)
        token_ids = []
        for batch in _batch_words(
            pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " ")
        ):
            token_ids += self.model_only.encode_batch_fast([" ".join(batch)])[0].ids
        token_ids = np.array(token_ids, np.uint32)
        pretoken_ends = np.append(
            0, np.flatnonzero(np.isin(token_ids, self.closing_ids)) + 1
        )
        word_boundaries = np.append(
            0, np.cumsum(1 + (pc.binary_length(punctuation).to_numpy() > 0))
        )
        return pa.ListArray.from_arrays(
            pretoken_ends.take(word_boundaries, mode="clip"), token_ids
        )


def _batch_words(words: pa.Array) -> list[list[str]]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    return [
        word_list[start : start + WORDS_PER_CALL]
        for start in range(0, len(word_list), WORDS_PER_CALL)
    ]
