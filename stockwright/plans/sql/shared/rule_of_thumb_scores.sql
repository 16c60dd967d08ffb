-- Every labelled row of both tasks with its model-free score.
scores AS (
    SELECT 'delay' AS task, order_date AS day, delay_flag AS label, supplier_prior_delay_rate AS score
    FROM (${delay_training_features})
    UNION ALL
    SELECT 'stockout', stock_date, stockout_risk_within_14d,
           (greatest(safety_stock::BIGINT, 0) + 1)
               / (greatest(safety_stock::BIGINT, 0) + greatest(closing_stock, 0) + 2)
    FROM (${stockout_training_features})
)
