WITH orders AS (
    SELECT DISTINCT *,
           ((actual_delivery_date > promised_date) IS TRUE)::INT AS delay_flag,
           (delay_flag * (actual_delivery_date - promised_date))::INT AS delay_days
    FROM purchase_orders
    WHERE status = 'delivered' AND supplier_id IS NOT NULL
)
SELECT po_id, order_date, orders.supplier_id, part_id, category, lead_time_days, quantity, unit_price,
       month(order_date)::INT AS month, (isodow(order_date) - 1)::INT AS day_of_week,
       coalesce(sum(delay_flag) OVER earlier / count(*) OVER earlier, 0) AS supplier_prior_delay_rate,
       coalesce(avg(delay_days) OVER earlier, 0) AS supplier_prior_avg_delay,
       count(*) OVER earlier AS supplier_prior_orders,
       delay_flag, delay_days
FROM orders LEFT JOIN parts USING (part_id)
WINDOW earlier AS (
    PARTITION BY orders.supplier_id ORDER BY order_date, po_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
