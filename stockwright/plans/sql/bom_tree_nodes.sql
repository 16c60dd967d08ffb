SELECT root_part_id, part_id, replace(part_name, '"', '''') AS part_label, min(level) AS min_level,
       count(*) AS path_count
FROM (${bom_tree})
GROUP BY ALL
