"""Serving features with `as_trained=True` shuffle only each part's latest days, even with duplicate rows."""

from stockwright.ml import stockout_features
from stockwright.sources.extracts import read_tables
from tests.support import day, values, write_folder
from tests.test_shuffle_sizes import count_shuffled_rows, stages_run


def test_serving_prunes_old_rows_before_shuffle_and_deduplicates(spark, tmp_path):
    ledger = [
        {"stock_date": day(n), "consumed_quantity": n % 9, "received_quantity": n % 17}
        for n in range(1, 1_001)
    ]
    folder = write_folder(
        tmp_path, {"inventory": ledger + ledger[-20:] * 3, "parts": [{}]}
    )
    inventory, parts = read_tables(spark, folder, "inventory", "parts").values()
    serving_df = stockout_features.serving_features(inventory, parts, as_trained=True)
    with stages_run(spark) as stages:
        rows = values(serving_df)
    assert rows == [
        values(stockout_features.training_features(inventory, parts))[-1][:-1]
    ]
    assert 0 < count_shuffled_rows(stages) < len(ledger) / 2
