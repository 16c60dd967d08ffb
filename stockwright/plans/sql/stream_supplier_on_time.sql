WITH ${last_changes}
SELECT supplier_id,
       count(*) AS order_count,
       count(*) FILTER (status = 'open') AS open_orders,
       count(actual_delivery_date) FILTER (status = 'delivered') AS delivered_orders,
       count(*) FILTER (status = 'delivered' AND actual_delivery_date <= promised_date) AS on_time_orders,
       (round(10000 * on_time_orders / nullif(delivered_orders, 0)) / 100)::DECIMAL(5, 2) AS on_time_rate_pct
FROM last_changes
WHERE NOT is_deleted AND supplier_id IS NOT NULL
GROUP BY supplier_id
