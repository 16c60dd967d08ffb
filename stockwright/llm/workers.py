"""Helpers for running this package's Python code on executors as Arrow UDFs."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockwright.session import new_work_folder
from stockwright.sources import files

PACKAGE_ROOT = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = "stockwright-workers.zip"
CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
UPLOAD_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors, which may not have it installed, and limit the Arrow batch size.

    Spark defaults to 64 MB per batch, and several copies of each batch are held off-heap. A batch size already
    configured on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with UPLOAD_LOCK:
        if not any(
            path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            path = f"{new_work_folder(spark, 'code')}/{ARCHIVE_NAME}"
            files.write_bytes(spark, path, _build_package_archive())
            spark.sparkContext.addPyFile(path)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes``. Texts are never split, so a slice may run over by one text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def make_chunked_udf(
    spark: SparkSession, func: Callable[[pa.Array], dict], ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from ``func``, which maps non-null texts to one array per field of the struct ``ddl``.

    Each batch is passed to ``func`` in chunks to bound memory usage.
    """
    prepare_workers(spark)
    fields = list(to_arrow_type(StructType.fromDDL(ddl)))

    def to_struct_array(arrays: dict) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(arrays[field.name], field.type) for field in fields],
            fields=fields,
        )

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(func(chunk)) for chunk in iter_text_chunks(texts)]
        )

    return _make_nondeterministic_udf(apply_to_chunks, ddl)


def make_row_udf(
    spark: SparkSession, func: Callable[..., Any], ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from ``func``, which maps one row's values to the fields of the struct ``ddl``."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(StructType.fromDDL(ddl))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(*(value.as_py() for value in row))
                for row in zip(*columns, strict=True)
            ],
            arrow_type,
        )

    return _make_nondeterministic_udf(apply_to_rows, ddl)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in PACKAGE_ROOT.rglob("*.py"):
            archive.write(source, source.relative_to(PACKAGE_ROOT.parent))
    return buffer.getvalue()


def _make_nondeterministic_udf(
    func: Callable[..., pa.Array], ddl: str
) -> Callable[..., Column]:
    # If the UDF were deterministic, Spark would push down filters on its result and evaluate it twice.
    return F.arrow_udf(func, ddl).asNondeterministic()
