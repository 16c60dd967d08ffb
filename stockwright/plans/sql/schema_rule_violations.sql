WITH ${extract_rows},
checked AS (
    SELECT table_name, column_name,
           value IS NULL AND column_name <> 'actual_delivery_date'
               AND (table_name, column_name) <> ('parts', 'supplier_id') AS not_null,
           length(value) > CASE WHEN column_name IN ('supplier_name', 'part_name') THEN 150
                                WHEN column_name IN ('country', 'region', 'supplier_category', 'category') THEN 80
                                WHEN column_name IN ('po_id', 'order_id', 'part_type') THEN 30
                                WHEN column_name = 'status' OR ends_with(column_name, '_id') THEN 20 END AS max_length,
           CASE column_name
               WHEN 'part_type'
                   THEN value NOT IN ('raw_material', 'component', 'subassembly', 'assembly', 'finished_good')
               WHEN 'status' THEN value NOT IN ('delivered', 'open', 'cancelled') END AS allowed_value,
           starts_with(column_name, 'quantity') AND try_cast(value AS DOUBLE) <= 0 AS positive,
           regexp_matches(column_name, '^unit_|_stock$|_quantity$|_days$') AND try_cast(value AS DOUBLE) < 0
               AS non_negative,
           column_name IN ('promised_date', 'actual_delivery_date') AND value < (content ->> 'order_date')
               AS date_order,
           column_name = 'child_part_id' AND value = (content ->> 'parent_part_id') AS self_reference
    FROM cells
)
SELECT table_name, column_name, rule, count(*) AS violations
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (table_name, column_name)) INTO NAME rule VALUE broken)
WHERE broken
GROUP BY ALL
