"""Tests for validating, loading, appending and deleting records."""

from stockwright.plans import loading
from stockwright.sources.extracts import read_tables
from tests.support import day, values


def test_surrogate_keys_are_contiguous_across_two_loads(spark, awkward_folder):
    rows = (
        loading.inventory_surrogate_keys(spark, awkward_folder)
        .orderBy("inventory_id")
        .collect()
    )
    distinct_count = read_tables(spark, awkward_folder)["inventory"].distinct().count()
    assert [row.inventory_id for row in rows] == list(range(1, distinct_count + 1))
    assert [row.load_no for row in rows] == sorted(
        1 + (row.stock_date == day(40)) for row in rows
    )
