WITH ${known_stock_days}
SELECT stock_date, category,
       count(*) AS parts_tracked,
       coalesce(sum(closing_stock * unit_cost::DECIMAL(24, 2)), 0)::DECIMAL(38, 2) AS inventory_value,
       count(*) FILTER (closing_stock = 0) AS stockout_parts,
       count(*) FILTER (closing_stock <= safety_stock) AS breached_parts
FROM known_stock_days
GROUP BY ALL
