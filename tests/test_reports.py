"""Test supplier and inventory reports on cases small enough to verify by hand."""

from stockwright.analytics import demand, inventory, shortages, views
from stockwright.sources.extracts import register_tables
from tests.support import day, make_valid_rows, values, write_folder


def make_delivery_rows(supplier_id, *delays):
    return [
        {
            "po_id": f"{supplier_id}-{i}",
            "supplier_id": supplier_id,
            "actual_delivery_date": day(10 + delay),
        }
        for i, delay in enumerate(delays)
    ]


def make_inventory_rows(*closing_stocks, part_id="P1", **overrides):
    return [
        {
            "part_id": part_id,
            "stock_date": day(day_number),
            "closing_stock": closing_stock,
            **overrides,
        }
        for day_number, closing_stock in enumerate(closing_stocks, start=1)
        if closing_stock is not None
    ]


def test_missing_day_does_not_end_breach_episode(table):
    episodes = inventory.breach_episodes(
        table("inventory", *make_inventory_rows(11, 10, None, 0, 12, -1)),
        table("parts", {}),
    )
    assert values(episodes) == [
        ("P1", day(2), day(4), 2, 1, 0, day(5)),
        ("P1", day(6), day(6), 1, 0, -1, None),
    ]


def test_projected_stock_equal_to_safety_stock_is_a_breach(table):
    ledger = table(
        "inventory",
        *make_inventory_rows(11, consumed_quantity=1),
        *make_inventory_rows(None, 11, 11, consumed_quantity=0),
    )
    overdue_orders = table(
        "purchase_orders", {"status": "open", "promised_date": day(3), "quantity": 50}
    )
    position_df = shortages.projected_stock_position(
        ledger, table("parts", {}), overdue_orders
    )
    assert values(
        position_df, "overdue_quantity", "due_quantity", "first_breach_date"
    ) == [(50, 0, day(6))]


def test_delivery_date_is_not_counted_as_overdue(table):
    late_orders = table(
        "purchase_orders", {"promised_date": day(2), "actual_delivery_date": day(12)}
    )
    impact_df = shortages.late_orders_during_shortage(
        late_orders,
        table("inventory", *make_inventory_rows(-9, 3, *[50] * 8, 0, -9)),
        table("parts", {}),
    )
    assert values(
        impact_df, "delay_days", "breach_days", "stockout_days", "min_stock"
    ) == [(10, 2, 1, 0)]


def test_days_without_sales_count_as_zero_demand(table):
    sales = table(
        "sales_orders",
        {"quantity": 6},
        {"order_id": "later", "order_date": day(4), "quantity": 99},
    )
    assert values(
        demand.product_demand_windows(sales), "demand_date", "units", "demand_avg_7d"
    ) == [
        (day(1), 6, None),
        (day(2), 0, None),
        (day(3), 0, 3),
        (day(4), 99, 2),
    ]


def test_view_reflects_table_contents_at_query_time(spark, table, tmp_path):
    def get_total_orders(supplier_id):
        query = "SELECT total_orders FROM supplier_performance WHERE supplier_id = :id"
        return values(views.run_sql(spark, query, {"id": supplier_id}), "total_orders")

    register_tables(spark, write_folder(tmp_path, make_valid_rows()))
    views.register_views(spark)
    assert get_total_orders("S1") == [1]
    write_folder(
        tmp_path,
        make_valid_rows() | {"purchase_orders": make_delivery_rows("S1", 0, 1)},
    )
    assert get_total_orders("S1") == [2]
    table(
        "purchase_orders", *make_delivery_rows("S1", 0, 1, 2)
    ).createOrReplaceTempView("purchase_orders")
    assert get_total_orders("S1") == [3]
    assert get_total_orders("S1' OR 'x' = 'x") == []


def test_sql_reads_csv_files_added_after_registration(spark, tmp_path):
    (tmp_path / "bom.csv").mkdir()
    (tmp_path / "bom.csv" / "1.csv").write_text("parent_part_id\nA\n")
    register_tables(spark, str(tmp_path), "bom")
    (tmp_path / "bom.csv" / "2.csv").write_text("parent_part_id\nB\n")
    assert values(views.run_sql(spark, "SELECT * FROM bom")) == [("A",), ("B",)]
