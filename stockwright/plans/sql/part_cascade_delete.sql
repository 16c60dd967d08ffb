WITH outcomes AS (
    SELECT part_id,
           CASE WHEN part_id NOT IN (SELECT part_id FROM parts) THEN 'unknown'
                WHEN part_id IN (SELECT part_id FROM purchase_orders
                                 UNION SELECT part_id FROM inventory
                                 UNION SELECT product_id FROM sales_orders) THEN 'blocked'
                ELSE 'deleted' END AS outcome
    FROM (SELECT DISTINCT part_id FROM part_removals)
)
SELECT part_id, outcome, count(parent_part_id) AS bom_rows_removed
FROM outcomes LEFT JOIN bom ON outcome = 'deleted' AND part_id IN (parent_part_id, child_part_id)
GROUP BY ALL
