WITH ${deliveries}, ${known_stock_days}
SELECT po_id, deliveries.supplier_id, part_id, delay_days::INT AS delay_days,
       count(*) FILTER (closing_stock <= safety_stock) AS breach_days,
       count(*) FILTER (closing_stock = 0) AS stockout_days,
       min(closing_stock) AS min_stock
FROM deliveries JOIN known_stock_days USING (part_id)
WHERE stock_date >= promised_date AND stock_date < actual_delivery_date
GROUP BY ALL
HAVING breach_days > 0
