SELECT supplier_id, list_rank, month, months.delivered_orders, months.on_time_rate_pct
FROM (${supplier_register_by_region}) JOIN (${monthly_supplier_delivery}) AS months USING (supplier_id)
WHERE scope = 'all' AND list_rank <= 5
