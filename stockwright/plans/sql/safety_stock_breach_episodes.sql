WITH ${known_stock_days},
days AS (
    SELECT *, min(if(closing_stock > safety_stock, stock_date, NULL))
                  OVER (PARTITION BY part_id ORDER BY stock_date DESC) AS recovered_on
    FROM known_stock_days
)
SELECT part_id, min(stock_date) AS start_date, max(stock_date) AS end_date, count(*) AS breach_days,
       count(*) FILTER (closing_stock = 0) AS stockout_days, min(closing_stock) AS min_stock, recovered_on
FROM days
WHERE closing_stock <= safety_stock
GROUP BY part_id, recovered_on
