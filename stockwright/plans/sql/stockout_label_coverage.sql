WITH days AS (
    SELECT stock_date, stockout_risk_within_14d AS label,
           row_number() OVER (PARTITION BY part_id ORDER BY stock_date DESC) <= 14 AS is_short
    FROM (${stockout_training_features})
)
SELECT stock_date, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (is_short) AS short_horizon_rows, count(*) FILTER (is_short AND label = 0) AS unsettled_rows
FROM days
GROUP BY stock_date
