WITH RECURSIVE ${bom_paths}
SELECT root_part_id AS product_id, supplier_id, count(DISTINCT part_id) AS components_supplied,
       min(level) AS nearest_level, on_time_rate_pct,
       (row_number() OVER (PARTITION BY root_part_id ORDER BY on_time_rate_pct NULLS LAST, supplier_id))::INT
           AS risk_rank
FROM paths JOIN roots USING (root_part_id) JOIN suppliers USING (supplier_id)
LEFT JOIN (${supplier_performance}) USING (supplier_id)
WHERE is_product
GROUP BY root_part_id, supplier_id, on_time_rate_pct
