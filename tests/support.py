"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.schemas import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(12,3)": pa.decimal128(12, 3),
}


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Thursday, 2026-01-01."""
    return datetime.date(2026, 1, 1) + datetime.timedelta(day_number - 1)


def instant(day_number: int, hours: float = 12) -> datetime.datetime:
    midnight = datetime.datetime.combine(
        day(day_number), datetime.time(), datetime.timezone.utc
    )
    return midnight + datetime.timedelta(hours=hours)


COLUMN_DEFAULTS = {
    "supplier_id": "S1",
    "part_id": "P1",
    "product_id": "P1",
    "parent_part_id": "P2",
    "child_part_id": "P1",
    "part_type": "component",
    "status": "delivered",
    "movement_type": "issue",
    "promised_date": day(10),
    "actual_delivery_date": day(10),
    "safety_stock": 10,
    "line_no": 2,
}
TYPE_DEFAULTS = {
    "string": "x",
    "int": 1,
    "bigint": 1,
    "boolean": False,
    "date": day(1),
    "timestamp": instant(1),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    types = TABLES[name].types
    defaults = {
        column: COLUMN_DEFAULTS.get(column, TYPE_DEFAULTS.get(dtype, Decimal(1)))
        for column, dtype in types.items()
    }
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in types.items()]
    )
    return pa.Table.from_pylist([{**defaults, **row} for row in rows], schema)


def frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_valid_rows() -> dict[str, list[dict]]:
    """Return the minimal rows needed for the six extracts to pass all validation checks."""
    return {
        "suppliers": [{}],
        "parts": [{"part_id": "P1"}, {"part_id": "P2"}],
        "bom": [{}],
        "purchase_orders": [{"po_id": "O1"}],
        "inventory": [{}],
        "sales_orders": [{}],
    }


def make_extracts(
    spark: SparkSession, **extra_rows: list[dict]
) -> dict[str, DataFrame]:
    """Build DataFrames from :func:`make_valid_rows`, appending ``extra_rows`` to the named tables."""
    return {
        name: frame(spark, name, rows + extra_rows.get(name, []))
        for name, rows in make_valid_rows().items()
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if a single column is requested. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a 1e-9 tolerance."""

    def normalize(table: pa.Table) -> pa.Table:
        fields = [
            (
                field.name,
                pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        ]
        return table.cast(pa.schema(fields)).sort_by(
            [(name, "ascending") for name, dtype in fields if dtype != pa.float64()]
        )

    def values_match(left: object, right: object) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_doubles
            else left == right
        )

    actual = normalize(actual)
    expected = normalize(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        actual.to_pylist(), expected.to_pylist(), strict=True
    ):
        assert all(
            values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row}\nis not\n{expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
