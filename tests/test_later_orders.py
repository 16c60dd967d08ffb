"""Pre-aggregating orders up to the cutoff does not change the features of later orders."""

import pytest

from stockwright.ml import delay_features
from stockwright.ml.tasks import DELAY
from tests.support import day, values


@pytest.mark.parametrize(
    ("cutoff", "sorted_rows"), [(0, 200 + 1), (40, 40 + 3), (50, 3)]
)
def test_history_is_aggregated_per_supplier_before_sorting(
    table, monkeypatch, cutoff, sorted_rows
):
    orders = [
        {"po_id": f"O{n}", "supplier_id": f"S{n % 3}", "order_date": day(1 + n // 4)}
        | {"actual_delivery_date": day(n % 20) if n % 7 else None}
        for n in range(200)
    ]
    orders += [*orders[::5], {"po_id": "undated", "order_date": None}]
    tables = {
        "purchase_orders": table("purchase_orders", *orders),
        "parts": table("parts", {}),
    }
    full_df = DELAY.training_rows(tables)
    inputs = []
    totals_before = delay_features.totals_before
    monkeypatch.setattr(
        delay_features,
        "totals_before",
        lambda *args: inputs.append(args[0]) or totals_before(*args),
    )
    after_cutoff_df = DELAY.rows_after(tables, day(cutoff))
    assert after_cutoff_df.dtypes == full_df.dtypes
    assert values(after_cutoff_df) == [
        row for row in values(full_df) if row[1] and row[1] > day(cutoff)
    ]
    assert [sliced.frame.count() for sliced in inputs] == [sorted_rows]
