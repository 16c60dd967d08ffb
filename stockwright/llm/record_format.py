"""Binary format of a token record shard, which consists of two files. All numbers are little-endian.

``<shard>.records`` stores a sequence of frames::

    uint64 payload length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

    payload:  bool has_id | int64 doc_id | uint8 bytes per token id | token ids

``<shard>.index`` provides random access to records. It has one entry per frame plus an end-of-file entry, each with
two int64 values: the byte offset and the number of preceding tokens.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
HEADER = struct.Struct("<?qB")
INDEX_ENTRY = np.dtype([("offset", "<i8"), ("tokens_before", "<i8")])
# Conventional CRC masking constant for record formats, added after rotating the checksum.
MASK_DELTA = 0xA282EAD8


class CorruptRecord(ValueError):
    """Raised when a shard fails checksum validation or is inconsistent with its index."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset so that it stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return CHECKSUM.pack(((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF)


def serialize_record(doc_id: int | None, token_ids: np.ndarray, id_bytes: int) -> bytes:
    """Serialize one document as a frame."""
    payload = (
        HEADER.pack(doc_id is not None, doc_id or 0, id_bytes)
        + token_ids.astype(f"<u{id_bytes}").tobytes()
    )
    length = LENGTH.pack(len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def parse_record(frame: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a frame's length and both checksums, then return its document id and token ids."""
    prefix = frame[: LENGTH.size + CHECKSUM.size]
    payload = frame[LENGTH.size + CHECKSUM.size : -CHECKSUM.size]
    length = LENGTH.pack(len(payload))
    if prefix != length + masked_checksum(length):
        raise CorruptRecord("A record's length is damaged or does not match the index.")
    if frame[-CHECKSUM.size :] != masked_checksum(payload):
        raise CorruptRecord("A record's content does not match its checksum.")
    has_id, doc_id, id_bytes = HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{id_bytes}", offset=HEADER.size
    )
