"""Test that features have no look-ahead leakage and preprocessing is fitted on training rows only."""

import pytest
from pyspark.sql import functions as F

from stockwright.ml import delay_features, stockout_features
from stockwright.ml.preparation import CategoryEncoding, fit_numeric_scaling
from stockwright.ml.split import compute_time_split
from stockwright.ml.tasks import DELAY
from stockwright.sources.extracts import read_tables
from stockwright.sources.records import records_to_dataframe
from tests.support import day, values


def test_supplier_history_in_training_serving_and_point_in_time_features(table):
    orders_df = table(
        "purchase_orders",
        {"po_id": "a", "actual_delivery_date": day(14)},
        {"po_id": "b", "actual_delivery_date": None},
        {
            "po_id": "c",
            "order_date": day(14),
            "promised_date": day(20),
            "actual_delivery_date": day(20),
        },
        {
            "po_id": "d",
            "order_date": day(15),
            "promised_date": day(20),
            "actual_delivery_date": day(20),
        },
        {"po_id": "e", "order_date": day(15), "status": "open"},
    )
    parts_df = table("parts", {})
    history_columns = delay_features.RECORD
    training_df = delay_features.training_features(orders_df, parts_df)
    assert values(
        training_df, "po_id", *history_columns, "delay_flag", "delay_days"
    ) == [
        ("a", 0, 0, 0, 1, 4),
        ("b", 1, 4, 1, 0, None),
        ("c", 1 / 2, 4, 2, 0, 0),
        ("d", 1 / 3, 2, 3, 0, 0),
    ]
    serving_df = delay_features.serving_features(
        orders_df, parts_df, table("suppliers", {})
    )
    assert values(serving_df, "po_id", *history_columns) == [("e", 1 / 2, 2, 2)]
    point_in_time_df = delay_features.point_in_time_features(orders_df)
    assert values(point_in_time_df, "po_id", "known_orders") == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
        ("d", 1),
    ]
    known_outcomes_df = delay_features.training_features(
        orders_df, parts_df, known_outcomes_only=True
    )
    assert values(known_outcomes_df, "po_id", "supplier_prior_orders") == values(
        point_in_time_df, "po_id", "known_orders"
    )


def test_delay_features_do_not_depend_on_future_orders(spark, awkward_folder):
    orders_df, parts_df = read_tables(
        spark, awkward_folder, "purchase_orders", "parts"
    ).values()
    cutoff_filter = F.col("order_date") <= day(10)
    assert values(
        delay_features.training_features(orders_df, parts_df).filter(cutoff_filter)
    ) == values(
        delay_features.training_features(orders_df.filter(cutoff_filter), parts_df)
    )


def test_stockout_label_uses_next_14_rows_and_demand_uses_previous_7(table):
    inventory = [
        {
            "stock_date": day(2 * n),
            "consumed_quantity": n,
            "closing_stock": 10 if n == 16 else 99,
        }
        for n in range(1, 17)
    ]
    inventory = table("inventory", *inventory)
    parts_df = table("parts", {})
    rows = (
        stockout_features.training_features(inventory, parts_df)
        .orderBy("stock_date")
        .collect()
    )
    assert [row[stockout_features.LABEL] for row in rows] == [0, *[1] * 14, 0]
    assert [rows[i].demand_avg_7d for i in (0, 1, 2, 15)] == [8.5, 8.5, 1.5, 12]
    cutoff_imputed_df = stockout_features.training_features(
        inventory, parts_df, fill_until=day(6)
    )
    assert cutoff_imputed_df.orderBy("stock_date").first().demand_avg_7d == 2
    assert values(
        stockout_features.serving_features(inventory, parts_df), "demand_avg_7d"
    ) == [8.5]
    assert values(
        stockout_features.serving_features(inventory, parts_df, as_trained=True)
    ) == [rows[-1][:-1]]


@pytest.mark.parametrize(
    ("days", "cutoff"),
    [([5], 5), ([1, 11], 9), ([1, 2, 3, 4, 5, 60], 5), ([1, 1, 1, 1, 10], 2)],
)
def test_split_cutoff_is_interpolated_and_rounded_down(spark, days, cutoff):
    split = compute_time_split(
        records_to_dataframe(
            spark, [(day(n), 0) for n in days], "order_date date, delay_flag int"
        ),
        DELAY,
    )
    assert (split.cutoff, split.train_rows) == (
        day(cutoff),
        sum(n <= cutoff for n in days),
    )


def test_scaling_handles_constant_and_all_null_columns(spark):
    rows = [
        (True, 1.0, 0.1, None),
        (True, 4.0, 0.1, None),
        (True, None, 0.1, None),
        (False, None, 2.1, 7.0),
    ]
    numeric_df = records_to_dataframe(
        spark, rows, "train boolean, usual double, constant double, absent double"
    )
    stats = {
        row[0]: row[1:]
        for row in fit_numeric_scaling(
            numeric_df, numeric_df.columns[1:], F.col("train")
        ).collect()
    }
    assert stats["usual"] == pytest.approx((1, 2.5, 2.5, 1.5**0.5, 0, 0))
    assert stats["constant"] == pytest.approx((0, 0.1, 0.1, 1, 2, 2))
    assert stats["absent"] == (3, 0, 0, 1, 7, 7)


def test_encoding_imputes_nulls_with_mode_and_maps_unseen_values_to_null(spark):
    schema = "kind string, absent string"
    encoding = CategoryEncoding.fit(
        records_to_dataframe(spark, [(kind, None) for kind in "ccbba"], schema),
        ["kind", "absent"],
    )
    encoded_df = encoding.encode(
        records_to_dataframe(spark, [(None, None), ("c", "c"), ("new", None)], schema)
    )
    assert values(encoded_df, "kind", "kind_slot", "absent_slot") == [
        (None, 1, None),
        ("c", 2, None),
        ("new", None, None),
    ]
    assert encoding.slot_count == 3
