WITH ${loaded_tables},
funnel (table_name, rows_read, valid, linked, loaded) AS (
    SELECT 'suppliers', (SELECT count(*) FROM suppliers), count(*), count(*), count(*) FROM loaded_suppliers
    UNION ALL
    SELECT 'parts', (SELECT count(*) FROM parts), (SELECT count(*) FROM valid_parts), count(*), count(*)
    FROM loaded_parts
    UNION ALL
    SELECT 'bom', (SELECT count(*) FROM bom), (SELECT count(*) FROM valid_bom),
           count(*), count(DISTINCT (parent_part_id, child_part_id))
    FROM linked_bom
    UNION ALL
    SELECT 'purchase_orders', (SELECT count(*) FROM purchase_orders), (SELECT count(*) FROM valid_purchase_orders),
           count(*), count(DISTINCT po_id)
    FROM linked_purchase_orders
    UNION ALL
    SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(*) FROM valid_inventory),
           count(*), count(DISTINCT (part_id, stock_date))
    FROM linked_inventory
    UNION ALL
    SELECT 'sales_orders', (SELECT count(*) FROM sales_orders), (SELECT count(*) FROM valid_sales_orders),
           count(*), count(DISTINCT order_id)
    FROM linked_sales_orders
)
SELECT table_name, rows_read, rows_read - valid AS invalid_rows, valid - linked AS orphan_rows,
       linked - loaded AS duplicate_rows, loaded AS loaded_rows
FROM funnel
