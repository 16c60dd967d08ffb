"""Stockout features after the cutoff use only the history in the lookback window and match a full computation."""

import pytest

from stockwright.ml import stockout_features
from stockwright.ml.tasks import STOCKOUT
from tests.support import day, values


@pytest.mark.parametrize(
    ("cutoff", "windowed"), [(0, 103), (160, 20 + 14 + 3), (200, 14 + 3)]
)
def test_window_lookback_is_limited_to_fourteen_rows_per_part(
    table, monkeypatch, cutoff, windowed
):
    ledger = [
        {
            "stock_date": day(2 * n),
            "consumed_quantity": n % 9 or None,
            "received_quantity": n,
            "closing_stock": n % 40,
        }
        for n in range(1, 101)
    ]
    ledger += [row | {"part_id": "new"} for row in ledger[79:82]]
    tables = {
        "inventory": table("inventory", *ledger, *ledger[::3]),
        "parts": table("parts", {}),
    }
    expected = [
        row for row in values(STOCKOUT.training_rows(tables)) if row[1] > day(cutoff)
    ]
    inputs = []
    with_flows = stockout_features._with_recent_flows
    monkeypatch.setattr(
        stockout_features,
        "_with_recent_flows",
        lambda df: inputs.append(df) or with_flows(df),
    )
    assert values(STOCKOUT.rows_after(tables, day(cutoff))) == expected
    assert [df.count() for df in inputs] == [windowed]
