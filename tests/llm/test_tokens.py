"""Round-trip tests for token records and sequence packing, checked against full-text tokenization."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stockwright.llm import tokens
from stockwright.llm.packing import assemble_sequences, pack_documents
from stockwright.llm.record_format import CorruptRecord, serialize_record, parse_record
from stockwright.llm.token_records import read_token_records, write_token_records
from tests.llm.samples import (
    collect_multiset,
    make_corpus,
    make_edge_case_rows,
    random_text,
    tokenizer_file,
    reference_token_ids,
)

ROWS = make_edge_case_rows() + [
    (doc_id * 37 % 101, random_text(doc_id, doc_id)) for doc_id in range(60)
]
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
EDGE_CASE_CHARS = st.sampled_from(" \n\t\x0b\x1c\x85\xa0\u0301'sΣ1Aéß.,")
ENCODER = tokens.DocumentEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"), 2)


def unpack_token_ids(data):
    return tuple(np.frombuffer(data, "<u4").tolist())


def is_sorted_by_id(doc_ids):
    return doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))


@given(
    st.lists(
        st.text(
            st.characters(codec="utf-8")
            | st.characters(max_codepoint=255)
            | EDGE_CASE_CHARS
        ),
        max_size=5,
    )
)
@trials(max_examples=300, deadline=None, database=None)
def test_cached_word_encoding_matches_full_text_tokenization(texts):
    encoded = ENCODER.encode(pa.array(["", *texts]))
    assert [tuple(ids) for ids in encoded] == [
        reference_token_ids(text, 2) for text in ["", *texts]
    ]


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoding_matches_reference_with_small_chunks_and_full_cache(
    monkeypatch, name, by_words
):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 20)
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 500)
    texts = [random_text(seed % 7, 40) for seed in range(30)]
    encoder = tokens.DocumentEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), 7
    )
    assert encoder.ignores_spacing == by_words
    assert [tuple(ids) for ids in encoder.encode(pa.array(texts))] == [
        reference_token_ids(text, 7, name) for text in texts
    ]


def test_parse_record_detects_truncation_or_corruption_at_any_byte():
    frame = serialize_record(-3, np.array([1, 70_000]), 4)
    assert parse_record(frame)[0] == -3 and parse_record(frame)[1].tolist() == [
        1,
        70_000,
    ]
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                parse_record(corrupted)


def test_records_round_trip_in_sorted_or_shuffled_order(spark, settings, tmp_path):
    settings(NO_COALESCE_SETTINGS)
    folder = str(tmp_path / "my records")
    assert (
        write_token_records(make_corpus(spark, ROWS), folder, shard_bytes=500).count()
        > 8
    )
    records = read_token_records(spark, folder).collect()
    assert Counter(
        (row.doc_id, unpack_token_ids(row.ids)) for row in records
    ) == Counter((row[0], reference_token_ids(row[1], 2)) for row in ROWS)
    assert is_sorted_by_id([row.doc_id for row in records])
    assert [row.start for row in records] == [
        0,
        *accumulate(row.n_tokens for row in records[:-1]),
    ]

    shuffled = read_token_records(spark, folder, shuffle_seed=5).collect()
    assert (
        shuffled != records and sorted(shuffled, key=lambda row: row.start) == records
    )
    with pytest.raises(FileExistsError):
        write_token_records(make_corpus(spark, []), folder)

    shard = next(Path(folder).glob("shards/*.records"))
    shard.with_stem("left-by-a-lost-task").write_bytes(shard.read_bytes())
    assert read_token_records(spark, folder, shuffle_seed=5).collect() == shuffled
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, folder).collect()


def test_segments_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, settings
):
    single_partition_rows = collect_multiset(
        pack_documents(make_corpus(spark, ROWS[::-1]), 100)
    )
    settings(NO_COALESCE_SETTINGS)
    packed_df = pack_documents(make_corpus(spark, ROWS), 100)
    documents, position = [], 0
    for segment in packed_df.orderBy("sequence_id", "offset").collect():
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (
            divmod(position, 100) == (segment.sequence_id, segment.offset)
            and 0 < segment.length <= 100 - segment.offset
        )
        assert (segment.start, segment.length) == (
            len(documents[-1][2]),
            len(unpack_token_ids(segment.ids)),
        )
        documents[-1][2].extend(unpack_token_ids(segment.ids))
        position += segment.length
    assert Counter(
        (doc_id, size, tuple(ids)) for doc_id, size, ids in documents
    ) == Counter(
        (row[0], len(ids := reference_token_ids(row[1], 1)), ids) for row in ROWS
    )
    assert (
        is_sorted_by_id([doc_id for doc_id, *_ in documents])
        and collect_multiset(packed_df) == single_partition_rows
    )


@pytest.mark.parametrize(("last_text", "padding"), [("a a a", ()), ("a a", (9,) * 5)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, last_text, padding
):
    segments_df = pack_documents(
        make_corpus(spark, [(1, "a a a a a a"), (2, None), (3, last_text)]), 8
    )
    first, last = (
        assemble_sequences(segments_df, 8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert unpack_token_ids(first.ids) == (*reference_token_ids("a a a a a a", 1), 1)
    assert [tuple(boundary) for boundary in first.boundaries] == [
        (0, 7, 1, 0),
        (7, 1, 2, 0),
    ]
    assert unpack_token_ids(last.ids) == reference_token_ids(last_text, 1) + padding


def test_empty_tables(spark, tmp_path):
    assert write_token_records(make_corpus(spark, []), str(tmp_path)).isEmpty()
    assert read_token_records(spark, str(tmp_path)).isEmpty()
    assert pack_documents(make_corpus(spark, [])).isEmpty()
