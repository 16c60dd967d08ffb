SELECT (row_number() OVER (ORDER BY on_time_rate_pct, supplier_id))::INT AS list_rank,
       supplier_id, supplier_name, country, total_orders, on_time_rate_pct, avg_delay_days
FROM (${supplier_performance})
QUALIFY list_rank <= 10
