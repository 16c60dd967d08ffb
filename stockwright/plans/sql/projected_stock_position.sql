WITH ${known_stock_days},
today AS (
    SELECT part_id, safety_stock, max(stock_date) AS today, arg_max(closing_stock, stock_date) AS closing_stock,
           coalesce(sum(consumed_quantity), 0) AS consumed, greatest(count(consumed_quantity), 1) AS days
    FROM known_stock_days
    GROUP BY part_id, safety_stock
    HAVING max(stock_date) = (SELECT max(stock_date) FROM inventory)
), ahead AS (
    SELECT part_id, safety_stock, today, closing_stock, consumed, days, k,
           coalesce(sum(quantity) FILTER (promised_date - today BETWEEN 1 AND k), 0) AS due,
           coalesce(sum(quantity) FILTER (promised_date <= today), 0) AS overdue
    FROM (SELECT *, unnest(range(1, 15))::INT AS k FROM today)
    LEFT JOIN (SELECT DISTINCT * FROM purchase_orders WHERE status = 'open' AND quantity > 0) USING (part_id)
    GROUP BY ALL
)
SELECT part_id, closing_stock, safety_stock, consumed / days AS daily_demand,
       max(due)::BIGINT AS due_quantity, max(overdue)::BIGINT AS overdue_quantity,
       min(today + k) FILTER ((closing_stock + due) * days - k * consumed <= safety_stock * days) AS first_breach_date
FROM ahead
GROUP BY ALL
