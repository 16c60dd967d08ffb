SELECT * FROM (${bom_explosion_all_roots})
WHERE root_part_id = (SELECT min(part_id) FROM (${parts_catalog}) WHERE is_root_candidate)
