WITH days AS (SELECT DISTINCT * FROM inventory),
recent AS (
    SELECT part_id, stock_date, category, closing_stock, safety_stock, lead_time_days,
           if(count(consumed_quantity) OVER last_7 >= 2, avg(consumed_quantity) OVER last_7,
              (SELECT median(consumed_quantity) FROM days)) AS demand_avg_7d,
           coalesce(stddev_samp(consumed_quantity) OVER last_7, 0) AS demand_std_7d,
           if(count(received_quantity) OVER last_14 >= 2, avg(received_quantity) OVER last_14,
              (SELECT median(received_quantity) FROM days)) AS receipt_avg_14d,
           bool_or(closing_stock <= safety_stock) OVER next_14 AS breach_ahead
    FROM days LEFT JOIN parts USING (part_id)
    WINDOW last_7 AS (PARTITION BY part_id ORDER BY stock_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           last_14 AS (PARTITION BY part_id ORDER BY stock_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
           next_14 AS (PARTITION BY part_id ORDER BY stock_date ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING)
)
SELECT * EXCLUDE (breach_ahead), ${derived_stock_inputs}, (breach_ahead IS TRUE)::INT AS stockout_risk_within_14d
FROM recent
