WITH RECURSIVE ${bom_paths}
SELECT part_id,
       count(*) FILTER (len(ids) = 2) AS direct_parents,
       count(DISTINCT ids[1]) AS ancestor_count,
       count(DISTINCT ids[1]) FILTER (is_product) AS product_count,
       (min(len(ids) - 1) FILTER (is_product))::INT AS nearest_product_level
FROM parts LEFT JOIN walks ON ids[-1] = part_id LEFT JOIN roots ON root_part_id = ids[1]
GROUP BY part_id
