"""Read and write token ids on the executors as length-delimited binary records with an offset index.

A record folder contains ``shards`` in the :mod:`record_format` layout and a Parquet ``manifest`` that lists them in
order. Each task attempt writes shards under unique names, and only the attempt that Spark commits is recorded in the
manifest, so a lost executor at worst leaves orphaned files that are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.record_format import (
    INDEX_ENTRY,
    CorruptRecord,
    serialize_record,
    parse_record,
)
from stockwright.llm.tokens import DocumentEncoder, sort_by_doc_id, broadcast_encoder
from stockwright.llm.workers import prepare_workers
from stockwright.operators.checkpoints import materialize
from stockwright.operators.running import totals_before
from stockwright.sources import files

SHARD_BYTES = 256 * 1024 * 1024
BUFFER_BYTES = 4 * 1024 * 1024
SHARD_SUMMARY_DDL = "part long, name string, n_records long, n_tokens long"
RECORD_DDL = "doc_id long, start long, n_tokens long, ids binary"
RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_records(
    docs: DataFrame,
    folder: str,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and write one record per document, in ascending id order.

    ``folder`` must not already contain a manifest, and must be accessible to both Spark and PyArrow. Returns the
    manifest: ``shard`` (sequence number), ``name``, ``n_records``, ``n_tokens`` and ``start`` (global token offset).

    Each document ends with ``end_id``; a null or empty text produces only that token. A document is never split, even
    if it exceeds ``shard_bytes``. Rows are not deduplicated; rows with the same id are adjacent, and null ids sort
    last. Empty input produces an empty manifest, and extra columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token records.")
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    shards_uri = files.to_absolute_uri(spark, f"{folder}/shards")
    shard_summaries = materialize(
        sort_by_doc_id(docs)
        .mapInArrow(
            lambda batches: _write_partition(
                encoder.value, shards_uri, shard_bytes, batches
            ),
            SHARD_SUMMARY_DDL,
        )
        .withColumn("partition", F.spark_partition_id())
    )
    manifest = totals_before(
        shard_summaries,
        [],
        ["partition", "part"],
        {"shard": F.lit(1), "start": F.col("n_tokens")},
    )
    manifest.select("shard", "name", "n_records", "n_tokens", "start").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records using the index, one task per shard, and fail on any corrupt record.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32 values). If
    ``shuffle_seed`` is set, the shards and the records within each shard are shuffled deterministically.
    """
    prepare_workers(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    shards_uri = files.to_absolute_uri(spark, f"{folder}/shards")
    partition_id = F.col("shard")
    if shuffle_seed is not None:
        hashed_manifest = manifest.withColumn(
            "lot", F.xxhash64("shard", F.lit(shuffle_seed))
        )
        manifest = totals_before(
            hashed_manifest, [], ["lot", "shard"], {"turn": F.lit(1)}
        )
        partition_id = F.col("turn")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _batch_records(_read_shard(shards_uri, shard, shuffle_seed))

    return manifest.repartitionById(
        max(1, manifest.count()), partition_id.cast("int")
    ).mapInArrow(read_partition, RECORD_DDL)


def _write_partition(
    encoder: DocumentEncoder,
    shards_uri: str,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(shards_uri)
    file_system.create_dir(folder)
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True)
        for batch in batches
    )
    for part, first_document in enumerate(documents):
        name = uuid.uuid4().hex
        index = [(0, 0)]
        offset = 0
        n_tokens = 0
        with file_system.open_output_stream(
            f"{folder}/{name}.records", buffer_size=BUFFER_BYTES
        ) as file:
            for doc_id, token_ids in chain([first_document], documents):
                offset, n_tokens = offset + file.write(
                    serialize_record(doc_id, token_ids, encoder.id_bytes)
                ), n_tokens + len(token_ids)
                index.append((offset, n_tokens))
                if offset >= shard_bytes:
                    break
        with file_system.open_output_stream(f"{folder}/{name}.index") as file:
            file.write(np.array(index, INDEX_ENTRY).tobytes())
        yield pa.record_batch(
            {
                "part": [part],
                "name": [name],
                "n_records": [len(index) - 1],
                "n_tokens": [n_tokens],
            }
        )


def _read_shard(
    shards_uri: str, shard: dict, shuffle_seed: int | None
) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(f"{shards_uri}/{shard['name']}")
    with file_system.open_input_stream(f"{path}.index") as file:
        index = np.frombuffer(file.read(), INDEX_ENTRY)
    if len(index) != shard["n_records"] + 1:
        raise CorruptRecord(f"{path}.index does not list {shard['n_records']} records.")
    read_order = np.arange(shard["n_records"])
    if shuffle_seed is not None:
        np.random.default_rng([shuffle_seed, shard["shard"]]).shuffle(read_order)
    with file_system.open_input_file(f"{path}.records") as file:
        sequential_stream = (
            pa.BufferedInputStream(file, BUFFER_BYTES) if shuffle_seed is None else None
        )
        for record_idx in read_order:
            (byte_start, token_start), (byte_end, token_end) = index[
                record_idx : record_idx + 2
            ].tolist()
            frame = (
                sequential_stream.read(byte_end - byte_start)
                if sequential_stream
                else file.read_at(byte_end - byte_start, byte_start)
            )
            doc_id, token_ids = parse_record(frame)
            if len(token_ids) != token_end - token_start:
                raise CorruptRecord(
                    f"{path}.index miscounts the tokens of record {record_idx}."
                )
            global_start = shard["start"] + token_start
            yield {
                "doc_id": doc_id,
                "start": global_start,
                "n_tokens": len(token_ids),
                "ids": token_ids.astype("<u4").tobytes(),
            }


def _batch_records(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record["ids"])) >= BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
