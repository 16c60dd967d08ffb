"""Test that supplier history features for a batch of orders do not require the full daily history."""

from stockwright.ml.delay_features import (
    RECORD,
    aggregate_daily_history,
    prune_history_for_orders,
    with_prior_history,
)
from tests.support import day, values


def test_supplier_history_before_first_batch_order_is_aggregated_into_one_row(table):
    history_rows = [
        {
            "po_id": f"{supplier}-{n}",
            "supplier_id": supplier,
            "order_date": day(n),
            "actual_delivery_date": day(n),
        }
        for supplier in ("S1", "S2", "S3")
        for n in range(1, 51)
    ]
    history_df = aggregate_daily_history(
        table("purchase_orders", *history_rows, {"order_date": None})
    )
    batch_keys = [
        ("S1", day(48)),
        ("S1", day(50)),
        ("S1", None),
        ("S2", day(60)),
        ("new", day(5)),
        (None, day(5)),
    ]
    orders_df = table(
        "purchase_orders",
        *[
            {"supplier_id": supplier, "order_date": date}
            for supplier, date in batch_keys
        ],
    )
    pruned_df = prune_history_for_orders(orders_df, history_df)
    columns = ["supplier_id", "order_date", *RECORD]
    assert values(pruned_df, "supplier_id", "orders") == [
        *[("S1", 1)] * 3,
        ("S1", 48),
        ("S2", 50),
    ]
    assert values(with_prior_history(orders_df, pruned_df), *columns) == values(
        with_prior_history(orders_df, history_df), *columns
    )
