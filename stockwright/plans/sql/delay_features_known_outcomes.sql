WITH ${deliveries},
orders AS (SELECT DISTINCT * FROM purchase_orders WHERE status = 'delivered' AND supplier_id IS NOT NULL)
SELECT o.po_id, o.supplier_id, o.order_date,
       count(known.po_id) AS known_orders,
       coalesce(avg(1 - on_time), 0) AS known_delay_rate,
       coalesce(avg(delay_days), 0) AS known_avg_delay,
       ((o.actual_delivery_date > o.promised_date) IS TRUE)::INT AS delay_flag
FROM orders AS o
LEFT JOIN deliveries AS known
       ON known.supplier_id = o.supplier_id
      AND known.order_date < o.order_date AND known.actual_delivery_date < o.order_date
GROUP BY ALL
