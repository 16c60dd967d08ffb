WITH ${extract_rows}
SELECT table_name, column_name, value AS missing_id, count(*) AS row_count
FROM cells
WHERE value IS NOT NULL
  AND (column_name = 'supplier_id' AND value NOT IN (SELECT supplier_id FROM suppliers)
       OR column_name IN ('part_id', 'parent_part_id', 'child_part_id', 'product_id')
          AND value NOT IN (SELECT part_id FROM parts))
GROUP BY ALL
