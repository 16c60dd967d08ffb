"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwright.sources.records import records_to_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke li mo nu ra se ti vo wu".split()

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc",
    "key",
    "group",
    "scan",
    "lines",
    "words",
    "kept",
    "ids",
    "host",
    "rule",
    "a.b",
]


def random_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null IDs, texts and labels, blank and very long texts, duplicates, and ID collisions."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (None, random_text(904, 30)),
        (None, random_text(905, 30)),
        (906, random_text(906, 40), None, None),
        (906, random_text(906, 40), None, None),
        (907, random_text(907, 20)),
        (907, random_text(908, 20)),
        (
            -5,
            "Ünïcode İstanbul ΟΔΟΣ 😀 non\xa0breaking e\u0301 <|endoftext|> it's 12\x1c34",
        ),
        (2**62, "\n".join(random_text(1000 + line, 20) for line in range(3000))),
    ]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text) or (doc_id, text, lang, source), adding columns with conflicting names."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        records_to_dataframe(
            spark, [(*row, len(row[1] or "")) for row in padded_rows], DOCUMENT_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, recursively converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or ["*"]).collect()))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    text: str | None, eos_token_id: int, name: str = "word_bpe_49k.json"
) -> tuple[int, ...]:
    return (
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))
