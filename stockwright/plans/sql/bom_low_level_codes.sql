WITH RECURSIVE ${bom_paths},
above AS (
    SELECT ids[-1] AS part_id, max(len(ids) - 1)::INT AS longest,
           bool_or(ids[1] IN (SELECT part_id FROM (${bom_cycle_parts}))) AS below_cycle
    FROM walks
    GROUP BY 1
)
SELECT part_id, if(below_cycle, NULL, coalesce(longest, 0)) AS low_level_code, below_cycle IS TRUE AS cycle_affected
FROM parts LEFT JOIN above USING (part_id)
