SELECT row_number() OVER (ORDER BY part_id) AS list_rank, *,
       part_type IN ('finished_good', 'assembly', 'subassembly') AS is_root_candidate
FROM parts
