WITH ${movements}
SELECT part_id, stock_date, sum(received)::BIGINT AS received_quantity, sum(consumed)::BIGINT AS consumed_quantity,
       count(*) AS movement_count, count(*) FILTER (recorded_at > moved_at + INTERVAL 24 HOUR) AS late_movements
FROM movements
GROUP BY ALL
