WITH RECURSIVE ${bom_paths},
sales AS (
    SELECT DISTINCT order_id, product_id, date_trunc('month', order_date)::DATE AS month, quantity AS units
    FROM sales_orders
    WHERE order_date IS NOT NULL AND quantity > 0 AND product_id IN (SELECT part_id FROM parts)
)
SELECT part_id, month, round(sum(quantity * units), 6)::DECIMAL(38, 6) AS required_quantity,
       count(DISTINCT product_id) AS product_count,
       round(required_quantity * unit_cost, 2)::DECIMAL(38, 2) AS required_cost
FROM sales JOIN paths ON root_part_id = product_id
GROUP BY part_id, month, unit_cost
