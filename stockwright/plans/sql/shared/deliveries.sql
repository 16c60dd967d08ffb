-- Each delivered order with a delivery date, once.
deliveries AS (
    SELECT DISTINCT *,
           (actual_delivery_date <= promised_date)::INT AS on_time,
           greatest(actual_delivery_date - promised_date, 0) AS delay_days,
           date_trunc('month', actual_delivery_date)::DATE AS month
    FROM purchase_orders
    WHERE status = 'delivered' AND actual_delivery_date IS NOT NULL
)
