WITH ${extract_rows},
widths (table_name, columns_checked) AS (
    VALUES ('suppliers', 0), ('parts', 8), ('bom', 0), ('purchase_orders', 9), ('inventory', 6), ('sales_orders', 4)
), issues (table_name, issue, violations) AS (
    SELECT table_name, 'table is empty', 1 FROM widths ANTI JOIN extract_rows USING (table_name)
    UNION ALL
    SELECT table_name, 'duplicate rows detected', count(*) - count(DISTINCT content) FROM extract_rows GROUP BY 1
    UNION ALL
    SELECT table_name, 'column entirely missing', columns_checked - count(DISTINCT column_name)
    FROM widths LEFT JOIN (SELECT * FROM cells WHERE value IS NOT NULL) USING (table_name)
    GROUP BY table_name, columns_checked
    UNION ALL
    SELECT 'parts', 'unknown supplier_id', count(supplier_id) FROM parts ANTI JOIN suppliers USING (supplier_id)
    UNION ALL
    SELECT 'parts', 'negative unit cost', count(*) FROM parts WHERE unit_cost < 0
    UNION ALL
    SELECT 'bom', 'unknown part reference', count(*) FROM bom
    WHERE parent_part_id NOT IN (SELECT part_id FROM parts) OR child_part_id NOT IN (SELECT part_id FROM parts)
    UNION ALL
    SELECT 'bom', 'self-reference detected', count(*) FROM bom WHERE parent_part_id = child_part_id
    UNION ALL
    SELECT 'purchase_orders', 'unknown supplier_id', count(*)
    FROM purchase_orders ANTI JOIN suppliers USING (supplier_id)
    UNION ALL
    SELECT 'purchase_orders', 'unknown part_id', count(*) FROM purchase_orders ANTI JOIN parts USING (part_id)
    UNION ALL
    SELECT 'purchase_orders', 'non-positive purchase quantity', count(*) FROM purchase_orders WHERE quantity <= 0
    UNION ALL
    SELECT 'inventory', 'unknown part_id', count(*) FROM inventory ANTI JOIN parts USING (part_id)
    UNION ALL
    SELECT 'sales_orders', 'unknown product_id', count(*) FROM sales_orders ANTI JOIN parts ON part_id = product_id
)
SELECT * FROM issues WHERE violations > 0
