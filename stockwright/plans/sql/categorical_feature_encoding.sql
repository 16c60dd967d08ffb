WITH inputs AS (
    SELECT po_id, order_date <= (SELECT cutoff FROM (${time_split_summary}) WHERE task = 'delay') AS is_train,
           unnest([1, 2, 3]) AS input, unnest([supplier_id, part_id, category]) AS value
    FROM (${delay_training_features})
), levels AS (
    SELECT input, value, count(*) AS uses, row_number() OVER (ORDER BY input, value) - 1 AS slot
    FROM inputs
    WHERE is_train AND value IS NOT NULL
    GROUP BY input, value
), filled AS (
    SELECT po_id, is_train, input, coalesce(value, commonest) AS value
    FROM inputs
    LEFT JOIN (SELECT input, first(value ORDER BY uses DESC, value) AS commonest FROM levels GROUP BY ALL) USING (input)
)
SELECT po_id, is_train,
       max(slot) FILTER (input = 1) AS supplier_slot,
       max(slot) FILTER (input = 2) AS part_slot,
       max(slot) FILTER (input = 3) AS category_slot,
       (SELECT count(*) FROM levels) AS slot_count
FROM filled LEFT JOIN levels USING (input, value)
GROUP BY po_id, is_train
