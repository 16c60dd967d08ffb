"""Convert small collections of job audit records to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import get_type_hints

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPARK_TYPES = {str: "string", int: "bigint", float | None: "double"}


def record_type_to_ddl(record_type: type) -> str:
    """Build a DDL schema string from a named tuple's type hints."""
    return ", ".join(
        f"{name} {SPARK_TYPES[field_type]}"
        for name, field_type in get_type_hints(record_type).items()
    )


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it does not start Python workers."""
    schema = StructType.fromDDL(ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
