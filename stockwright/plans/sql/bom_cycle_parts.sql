WITH RECURSIVE ${bom_paths},
reach AS (SELECT DISTINCT ids[1] AS top, ids[-1] AS bottom FROM walks)
SELECT down.top AS part_id, least(down.top, min(down.bottom)) AS cycle_group, count(*) + 1 AS group_size
FROM reach AS down JOIN reach AS up ON up.top = down.bottom AND up.bottom = down.top
GROUP BY down.top
