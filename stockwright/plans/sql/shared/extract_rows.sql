-- Every row of the six extracts as a JSON object, and every value in them as text.
extract_rows (table_name, key_1, key_2, content) AS (
    SELECT 'suppliers', supplier_id, '', to_json(t) FROM suppliers AS t
    UNION ALL SELECT 'parts', part_id, '', to_json(t) FROM parts AS t
    UNION ALL SELECT 'bom', parent_part_id, child_part_id, to_json(t) FROM bom AS t
    UNION ALL SELECT 'purchase_orders', po_id, '', to_json(t) FROM purchase_orders AS t
    UNION ALL SELECT 'inventory', part_id, stock_date::VARCHAR, to_json(t) FROM inventory AS t
    UNION ALL SELECT 'sales_orders', order_id, '', to_json(t) FROM sales_orders AS t
), cells AS (
    SELECT *, content ->> column_name AS value
    FROM (SELECT table_name, content, unnest(json_keys(content)) AS column_name FROM extract_rows)
)
