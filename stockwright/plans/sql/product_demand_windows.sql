WITH sales AS (
    SELECT DISTINCT order_id, product_id, order_date AS demand_date, quantity
    FROM sales_orders
    WHERE order_date IS NOT NULL AND quantity > 0
), calendar AS (
    SELECT product_id, unnest(generate_series(min(demand_date), max(demand_date), INTERVAL 1 DAY))::DATE AS demand_date
    FROM sales
    GROUP BY product_id
), days AS (
    SELECT product_id, demand_date, count(order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM calendar LEFT JOIN sales USING (product_id, demand_date)
    GROUP BY ALL
)
SELECT *, if(count(*) OVER week >= 2, avg(units) OVER week, NULL) AS demand_avg_7d,
       stddev_samp(units) OVER week AS demand_std_7d
FROM days
WINDOW week AS (PARTITION BY product_id ORDER BY demand_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
