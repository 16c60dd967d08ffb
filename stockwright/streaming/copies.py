"""Deduplicate rows across the micro-batches of a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup, filter_by_keys
from stockwright.sources.store import Version


def deduplicate_across_batches(
    version: Version, state_table: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a batch's distinct rows whose keys were not in any earlier batch, with no limit on lateness.

    Seen keys are persisted in ``state_table`` rather than executor memory, and are committed with the batch. Put a
    date column first in ``key`` so each batch only scans the keys for its own dates.
    """
    deduplicated = materialize(df.distinct())
    if version.has(state_table):
        seen_keys = lookup(filter_by_keys(version.read(state_table), deduplicated, key))
        deduplicated = deduplicated.join(seen_keys, list(key), "left_anti")
    version.append(state_table, deduplicated.select(*key), key)
    return deduplicated
