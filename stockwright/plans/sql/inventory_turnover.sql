WITH ${known_stock_days}
SELECT part_id, category,
       count(*) AS days_tracked,
       avg(closing_stock) AS avg_stock,
       sum(consumed_quantity)::BIGINT AS total_consumed,
       total_consumed / nullif(avg_stock, 0) AS turnover,
       days_tracked / nullif(turnover, 0) AS days_of_supply
FROM known_stock_days
GROUP BY part_id, category
