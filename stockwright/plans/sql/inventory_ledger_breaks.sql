WITH days AS (
    SELECT part_id, stock_date, opening_stock, closing_stock,
           if(received_quantity IS NULL OR consumed_quantity IS NULL, NULL,
              greatest(opening_stock::BIGINT + received_quantity - consumed_quantity, 0)) AS expected_closing,
           lag(closing_stock) OVER series AS previous_closing,
           coalesce(stock_date - lag(stock_date) OVER series - 1, 0)::INT AS missing_days
    FROM (SELECT DISTINCT * FROM inventory)
    WINDOW series AS (PARTITION BY part_id ORDER BY stock_date)
)
SELECT *,
       (expected_closing <> closing_stock) IS TRUE AS balance_break,
       (missing_days = 0 AND previous_closing <> opening_stock) IS TRUE AS carry_break
FROM days
WHERE balance_break OR carry_break OR missing_days > 0
