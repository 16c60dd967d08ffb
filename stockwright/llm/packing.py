"""Sequence packing: concatenate all documents' token ids and split the stream into fixed-length sequences.

The first pass tokenizes each partition and stores every document's partition-local offset. Prefix sums over the
partition totals convert these to global offsets, so the second pass splits each document independently, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.corpus import materialize_to_parquet
from stockwright.llm.tokens import (
    CHUNK_BYTES,
    DocumentEncoder,
    sort_by_doc_id,
    broadcast_encoder,
)
from stockwright.llm.workers import iter_text_chunks
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup
from stockwright.operators.running import totals_before

ID_BYTES = 4
ENCODED_SCHEMA = "doc_id long, local_start long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and pack them into fixed-length sequences in ``doc_id`` order.

    Returns one boundary record per document piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned 32-bit integers).
    The last sequence may be shorter. The result does not depend on how the input is partitioned.

    Each document ends with ``end_id``, which is the only token of a null or empty text. Long texts span as many
    sequences as needed. Every row is packed, including duplicates; rows with the same id are adjacent, and null ids
    sort last. Empty input returns no rows, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    encoded = materialize_to_parquet(
        sort_by_doc_id(docs)
        .mapInArrow(
            lambda batches: _encode_partition(encoder.value, batches), ENCODED_SCHEMA
        )
        .withColumn("partition", F.spark_partition_id()),
        "token-ids",
    )
    partition_totals = materialize(
        encoded.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens"))
    )
    offsets = totals_before(
        partition_totals, [], ["partition"], {"partition_start": F.col("tokens")}
    ).drop("tokens")
    joined = encoded.join(lookup(offsets), "partition").withColumn(
        "first", F.expr("partition_start + local_start")
    )
    # Computing length(ids) inside the generator makes Spark read the ids once per document, not once per piece.
    last_token_sql = f"first + length(ids) div {ID_BYTES} - 1"
    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, ({last_token_sql}) div {sequence_length})"
    )
    seq_start = F.col("sequence_id") * sequence_length
    doc_start = F.col("first")
    piece_start = F.greatest(doc_start, seq_start)
    start = piece_start - doc_start
    length = (
        F.least(doc_start + F.col("doc_tokens"), seq_start + sequence_length)
        - piece_start
    )
    return joined.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - seq_start).alias("offset"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one training row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries`` (offset, length, doc_id and start of each piece,
    for attention masks). A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    num_tokens = F.col("n_tokens")
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_length = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens)
        .otherwise(sequence_length)
        .cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                token_ids,
                padded_length * ID_BYTES,
                F.lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _encode_partition(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
            encoded = [ids.tobytes() for ids in encoder.encode(texts)]
            token_counts = np.array([len(ids) // ID_BYTES for ids in encoded], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                    "local_start": token_offset
                    + np.cumsum(token_counts)
                    - token_counts,
                    "doc_tokens": token_counts,
                    "ids": pa.array(encoded, pa.binary()),
                }
            )
            row_offset = row_offset + len(texts)
            token_offset = token_offset + token_counts.sum()
