WITH ${known_stock_days}
SELECT part_id,
       count(*) AS days_tracked,
       max(stock_date) AS latest_date,
       arg_max(closing_stock, stock_date) AS current_stock,
       (round(100 * sum(closing_stock) / count(*)) / 100)::DECIMAL(12, 2) AS avg_stock,
       sum(consumed_quantity)::BIGINT AS total_consumed,
       sum(received_quantity)::BIGINT AS total_received,
       count(*) FILTER (closing_stock <= safety_stock) AS safety_stock_days,
       count(*) FILTER (closing_stock = 0) AS stockout_days
FROM known_stock_days
GROUP BY part_id
