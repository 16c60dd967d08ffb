WITH RECURSIVE ${bom_paths}
SELECT root_part_id, part_id, count(*) AS path_count, min(level) AS min_level, max(level) AS max_level,
       round(sum(quantity), 6)::DECIMAL(38, 6) AS total_quantity,
       round(total_quantity * unit_cost, 2)::DECIMAL(38, 2) AS total_cost
FROM paths JOIN roots USING (root_part_id)
GROUP BY root_part_id, part_id, unit_cost
