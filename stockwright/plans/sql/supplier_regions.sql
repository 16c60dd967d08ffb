WITH ${deliveries}
SELECT region, count(DISTINCT supplier_id) AS supplier_count, count(*) AS total_orders,
       (round(10000 * sum(on_time) / count(*)) / 100)::DECIMAL(5, 2) AS on_time_rate_pct
FROM deliveries JOIN suppliers USING (supplier_id)
WHERE region IS NOT NULL
GROUP BY region
