"""Parquet table store with atomic multi-table commits.

Plain Parquet folders cannot be overwritten while they are being read, and a job that fails between two writes
leaves them inconsistent. Every write therefore goes to a new folder, and a versioned JSON manifest, published
last, lists the folders and files in each table. The store never deletes files: those not referenced by the latest
manifest are left to the storage retention policy. Only one writer at a time is supported.

Tables updated by key are range-partitioned into files by that key. An upsert then scans only the
files in its key range, and rewrites only those that contain a matching key.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockwright.operators.joins import (
    filter_by_sized_keys,
    materialize_with_size,
    split_by_keys,
)
from stockwright.sources import files
from stockwright.sources.records import records_to_dataframe

ROWS_PER_FILE = 2_000_000
# Session config key holding the source data folder of a table registered as a temporary view.
REGISTERED_FROM = "spark.stockwright.registered.{table}"


@dataclass
class StoredTable:
    """A table's manifest entry: schema, data paths relative to the store root, and sort ``key``, if any."""

    schema: str
    paths: list[str]
    key: list[str]


class Store:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> Version:
        """Return the latest committed version."""
        manifest_path = files.find_last_match(
            self.spark, f"{self.root}/_manifests/*.json"
        )
        if manifest_path is None:
            return Version(self, number=0, tables={}, progress={})
        manifest = files.read_json(self.spark, manifest_path)
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Version(self, manifest["number"], tables, manifest["progress"])

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.current().read(name)

    @contextmanager
    def commit(self) -> Iterator[Version]:
        """Yield a writable version, then commit it and refresh registered views if the block succeeds."""
        version = self.current()
        yield version
        tables = {name: asdict(table) for name, table in version.tables.items()}
        manifest = {
            "number": version.number + 1,
            "tables": tables,
            "progress": version.progress,
        }
        files.publish_json(
            self.spark,
            f"{self.root}/_manifests/{manifest['number']:012d}.json",
            manifest,
        )
        for name in version.tables:
            if (
                self.spark.conf.get(REGISTERED_FROM.format(table=name), None)
                == self.root
            ):
                version.read(name).createOrReplaceTempView(name)


class Version:
    """A snapshot of a store. Its writes are visible to its own reads immediately, and to other readers on commit.

    ``progress`` tracks each stream's position and is committed atomically with the tables.
    """

    def __init__(
        self,
        store: Store,
        number: int,
        tables: dict[str, StoredTable],
        progress: dict[str, int],
    ):
        self.spark = store.spark
        self.root = store.root
        self.number = number
        self.tables = tables
        self.progress = progress

    def in_session(self, spark: SparkSession) -> Version:
        """Return this snapshot bound to another session for reading."""
        return Version(Store(spark, self.root), self.number, self.tables, self.progress)

    def has(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return name in self.tables

    def read(self, name: str, if_absent: str | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with schema ``if_absent``, or raise if unset."""
        if not self.has(name):
            if if_absent is None:
                raise LookupError(f"There is no table {name} in {self.root}.")
            return records_to_dataframe(self.spark, [], if_absent)
        return self._scan(name, self.tables[name].paths)

    def replace(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> int:
        """Overwrite the table with ``rows``, sorted by ``key`` if given, and return the row count."""
        folder, row_count = self._write(name, rows, key)
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        self.tables[name] = StoredTable(schema, [folder], list(key))
        return row_count

    def append(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> int:
        """Append ``rows``, sorted by ``key`` if given, and return their count. They must be new to the table."""
        if not self.has(name):
            return self.replace(name, rows, key)
        folder, row_count = self._write(name, rows, key)
        if row_count:
            self.tables[name].paths.append(folder)
        return row_count

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        delete_where: Column | None = None,
    ) -> None:
        """Insert, update or delete rows by ``key``, which must be unique and non-null."""
        keep_condition = F.lit(True) if delete_where is None else ~delete_where
        if not self.has(name):
            self.replace(name, rows.filter(keep_condition), key)
            return
        target = self.read(name)
        changes = materialize_with_size(
            rows.select(*key, *(column for column in rows.columns if column not in key))
        )
        # Collects at most one path per file, no more than the driver needs to plan a table scan.
        matches = filter_by_sized_keys(
            target.select(*key, "_metadata.file_path"), changes, key
        ).select("file_path")
        touched_files = {
            _relative_path(row.file_path) for row in matches.distinct().collect()
        }
        merged = changes.frame.filter(keep_condition).select(target.columns)
        if touched_files:
            candidates = self._scan(name, sorted(touched_files))
            self.tables[name].paths = sorted(
                set(map(_relative_path, target.inputFiles())) - touched_files
            )
            if not changes.is_small:
                # Copy rows that cannot match a change in their existing sorted runs, avoiding a join and a re-sort.
                candidates, unchanged = split_by_keys(candidates, changes, key)
                self.append(name, unchanged)
            merged = merged.unionByName(
                candidates.join(changes.join_side, list(key), "left_anti")
            )
        self.append(name, merged, key)

    def compact(self, name: str) -> int:
        """Rewrite a table into one folder to compact the small files left by many batches."""
        return self.replace(name, self.read(name), self.tables[name].key)

    def forget(self, name: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its data files."""
        self.tables.pop(name, None)

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.tables[name].schema).parquet(
            *[f"{self.root}/{path}" for path in paths]
        )

    def _write(self, name: str, rows: DataFrame, key: Sequence[str]) -> tuple[str, int]:
        folder = f"{name}/{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = (rows.orderBy(*key) if key else rows).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            f"{self.root}/{folder}"
        )
        return folder, observation.get["rows"]


def _relative_path(file: str) -> str:
    """Return a data file's path relative to the store root: ``<table>/<folder>/<file>``."""
    return "/".join(file.split("/")[-3:])
