"""Document tokenization and deterministic ordering."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwright.llm.corpus import text_or_empty
from stockwright.llm.word_encoding import TOKEN_IDS_TYPE, WordEncoder
from stockwright.llm.words import split_on_whitespace
from stockwright.llm.workers import prepare_workers, iter_text_chunks
from stockwright.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CHUNK_BYTES = 4 * 1024 * 1024
KNOWN_WORDS = 600_000
SPACING_PROBE = "It's  a\tprobe,\nof 12 (small)\r\n\nÉwords \u0301x\x0bend\x0c. "


def default_tokenizer_path() -> str:
    """Return the default tokenizer's URI, in the local folder set by the ``TOKENIZER_DIR`` environment variable."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], DEFAULT_TOKENIZER).resolve()}"


class DocumentEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    If the tokenizer ignores whitespace, a text's token ids are the concatenation of its words' token ids. Each distinct
    word is then encoded once and stored in an LRU cache of up to ``KNOWN_WORDS`` entries, which is several times faster
    than encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.definition = tokenizer_json
        self.end_id = end_id
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], TOKEN_IDS_TYPE)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def word_encoder(self) -> WordEncoder:
        """The word encoder used for cache misses."""
        return WordEncoder(self.tokenizer)

    @cached_property
    def id_bytes(self) -> int:
        """The number of bytes needed per token id: 2 or 4."""
        return (
            2 if max(self.end_id, *self.tokenizer.get_vocab().values()) < 2**16 else 4
        )

    @cached_property
    def ignores_spacing(self) -> bool:
        """Whether words encode to the same token ids regardless of surrounding whitespace."""
        return self._text_ids(SPACING_PROBE) == [
            token_id
            for word in SPACING_PROBE.split()
            for token_id in self._text_ids(word)
        ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids as a little-endian uint32 array. Texts must be non-null."""
        end_token = np.array([self.end_id], "<u4")
        for chunk in iter_text_chunks(texts, CHUNK_BYTES):
            encoded = (
                self._by_words(chunk)
                if self.ignores_spacing
                else map(self._text_ids, chunk.to_pylist())
            )
            yield from (
                np.concatenate([np.asarray(token_ids, "<u4"), end_token])
                for token_ids in encoded
            )
        # Workers outlive the task, and Arrow's memory pool would otherwise retain the freed hash tables.
        pa.default_memory_pool().release_unused()

    def _text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _by_words(self, texts: pa.Array) -> list[np.ndarray]:
        words, text_indices = split_on_whitespace(texts.cast(pa.string()))
        n_cached = len(self.known_words)
        encoded = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        vocabulary = encoded.dictionary
        vocab_indices = encoded.indices[n_cached:]
        token_ids = pa.concat_arrays(
            [self.known_ids, self.word_encoder.encode(vocabulary[n_cached:])]
        )
        # Move this chunk's words to the front so that the least recently used words are evicted.
        is_unused = (
            np.bincount(vocab_indices.to_numpy(), minlength=len(vocabulary)) == 0
        )
        retained_indices = np.argsort(is_unused, kind="stable")[:KNOWN_WORDS]
        self.known_words, self.known_ids = vocabulary.take(
            retained_indices
        ), token_ids.take(retained_indices)
        ids_per_word = token_ids.take(vocab_indices)
        text_boundaries = np.searchsorted(text_indices, np.arange(1, len(texts)))
        return np.split(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[text_boundaries],
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Broadcast[DocumentEncoder]:
    """Read a ``tokenizers`` file on the driver, from any file system, and broadcast an encoder built from it."""
    prepare_workers(spark)
    tokenizer_json = files.read_text(spark, tokenizer_path or default_tokenizer_path())
    return spark.sparkContext.broadcast(DocumentEncoder(tokenizer_json, end_id))


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and non-null ``text``, globally sorted by ascending id with null ids last.

    A hash of the text breaks ties and lets rows with the same id be split across partitions.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    return texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
