WITH RECURSIVE ${bom_paths},
own AS (SELECT part_id, greatest(lead_time_days, 0) AS own_lead_days FROM parts),
chains AS (
    SELECT ids[1] AS part_id, sum(own_lead_days) AS days
    FROM (SELECT ids, unnest(ids) AS part_id FROM walks) JOIN own USING (part_id)
    GROUP BY ids
)
SELECT part_id, own_lead_days, coalesce(max(days), own_lead_days)::BIGINT AS cumulative_lead_days
FROM own LEFT JOIN chains USING (part_id)
GROUP BY part_id, own_lead_days
