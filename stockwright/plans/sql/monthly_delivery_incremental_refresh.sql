SELECT supplier_id, date_trunc('month', actual_delivery_date)::DATE AS month,
       count(*) AS delivered_orders,
       count(*) FILTER (actual_delivery_date <= promised_date) AS on_time_orders,
       (round(10000 * on_time_orders / delivered_orders) / 100)::DECIMAL(5, 2) AS on_time_rate_pct
FROM (${purchase_order_upsert})
WHERE status = 'delivered' AND actual_delivery_date IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY 1, 2
