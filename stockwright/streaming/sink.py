"""Exactly-once delivery of micro-batches into a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stockwright.sources.store import Store, Version


def commit_each_batch(
    df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Version, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch's writes atomically with its batch ID.

    Spark replays the last batch if the query stopped before checkpointing it; the stored batch ID is used to skip
    batches that are already committed. The checkpoint is kept under the store root, so the two stay together.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().progress.get(name, -1):
            return
        with store.commit() as version:
            process_batch(version, batch_df)
            version.progress[name] = batch_id

    return df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
