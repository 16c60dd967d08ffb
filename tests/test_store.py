"""Commits are atomic, and upserts touch only the files that cover their keys."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockwright.sources import files
from stockwright.sources import store as store_module
from stockwright.sources.records import records_to_dataframe
from tests.support import values


@pytest.fixture
def pairs(spark):
    return lambda **rows: records_to_dataframe(
        spark, rows.items(), "key string, amount int"
    )


def test_failed_commit_leaves_all_tables_unchanged(store, pairs):
    with store.commit() as version:
        version.replace("first", pairs(a=1))
    with pytest.raises(InterruptedError), store.commit() as version:
        version.append("first", pairs(b=2))
        version.replace("second", pairs(c=3))
        assert values(version.read("first"), "key") == ["a", "b"]
        raise InterruptedError
    assert values(store.read("first")) == [("a", 1)]
    with pytest.raises(LookupError, match="no table second"):
        store.read("second")


def test_conflicting_concurrent_commit_is_rejected(store, pairs):
    with pytest.raises(FileExistsError), store.commit() as slow_writer:
        slow_writer.replace("table", pairs(a=1))
        with store.commit() as fast_writer:
            fast_writer.replace("table", pairs(a=2))
    assert values(store.read("table")) == [("a", 2)]


@pytest.mark.parametrize("rows_per_file", [1, 100])
def test_upserts_insert_update_delete_and_reinsert(
    store, pairs, monkeypatch, rows_per_file
):
    monkeypatch.setattr(store_module, "ROWS_PER_FILE", rows_per_file)
    for updates_df in (
        pairs(a=1, b=1, c=1, z=0),
        pairs(a=2, b=0, c=0),
        pairs(),
        pairs(b=5, d=1),
        pairs(d=2),
    ):
        with store.commit() as version:
            version.upsert(
                "table", updates_df, ["key"], delete_where=F.col("amount") == 0
            )
    with store.commit() as version:
        version.append("table", pairs(c=9))
    assert values(store.read("table")) == [("a", 2), ("b", 5), ("c", 9), ("d", 2)]


def test_small_upsert_reads_and_rewrites_only_the_affected_file(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "ROWS_PER_FILE", 10)
    amounts = {f"k{i * 37 % 100:02d}": 1 for i in range(100)}
    with store.commit() as version:
        version.replace("table", pairs(**amounts), ["key"])
    unaffected = {
        file: file.read_bytes() for file in sorted(Path(store.root).rglob("*.parquet"))
    }
    unaffected.pop(list(unaffected)[4])
    # Zero out everything but the Parquet footer in the unaffected files, so any job that scans them fails.
    for file, content in unaffected.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        files.write_bytes(
            store.spark, str(file), content[-footer_size:].rjust(len(content), b"\0")
        )
    with store.commit() as version:
        version.upsert("table", pairs(k41=2, k45x=3), ["key"])
    for file, content in unaffected.items():
        files.write_bytes(store.spark, str(file), content)
    assert {Path(store.root, p) for p in version.tables["table"].paths[:-1]} == set(
        unaffected
    ) and len(unaffected) == 9
    assert dict(values(store.read("table"))) == amounts | {"k41": 2, "k45x": 3}


def test_reader_keeps_its_snapshot_when_table_is_replaced(store, pairs):
    with store.commit() as version:
        version.replace("table", pairs(a=1))
    snapshot_df = store.read("table")
    paths_before = set(Path(store.root).rglob("*"))
    with store.commit() as version:
        version.replace("table", snapshot_df.withColumn("amount", F.col("amount") + 1))
    assert (values(snapshot_df), values(store.read("table"))) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert paths_before < set(Path(store.root).rglob("*"))
