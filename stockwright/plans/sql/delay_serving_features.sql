WITH ${deliveries},
open_orders AS (SELECT DISTINCT * FROM purchase_orders SEMI JOIN suppliers USING (supplier_id) WHERE status = 'open')
SELECT o.po_id, o.order_date, o.supplier_id, o.part_id, category, lead_time_days, o.quantity, o.unit_price,
       month(o.order_date)::INT AS month, (isodow(o.order_date) - 1)::INT AS day_of_week,
       coalesce(avg(1 - on_time), 0) AS supplier_prior_delay_rate,
       coalesce(avg(delay_days), 0) AS supplier_prior_avg_delay,
       count(earlier.po_id) AS supplier_prior_orders
FROM open_orders AS o
JOIN parts USING (part_id)
LEFT JOIN deliveries AS earlier ON earlier.supplier_id = o.supplier_id AND earlier.order_date < o.order_date
GROUP BY ALL
