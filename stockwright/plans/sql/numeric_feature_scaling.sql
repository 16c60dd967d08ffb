WITH inputs AS (
    SELECT 'delay' AS task, order_date AS day,
           unnest(['lead_time_days', 'quantity', 'unit_price', 'month', 'day_of_week',
                   'supplier_prior_delay_rate', 'supplier_prior_avg_delay', 'supplier_prior_orders']) AS feature,
           unnest([lead_time_days, quantity, unit_price, month, day_of_week,
                   supplier_prior_delay_rate, supplier_prior_avg_delay, supplier_prior_orders]) AS value
    FROM (${delay_training_features})
    UNION ALL
    SELECT 'stockout', stock_date,
           unnest(['closing_stock', 'safety_stock', 'lead_time_days', 'demand_avg_7d', 'demand_std_7d',
                   'receipt_avg_14d', 'days_of_cover', 'safety_stock_gap', 'month', 'day_of_week']),
           unnest([closing_stock, safety_stock, lead_time_days, demand_avg_7d, demand_std_7d,
                   receipt_avg_14d, days_of_cover, safety_stock_gap, month, day_of_week])
    FROM (${stockout_training_features})
), filled AS (
    SELECT task, feature, value IS NULL AS was_null, day <= cutoff AS is_train,
           coalesce(median(if(day <= cutoff, value, NULL)) OVER (PARTITION BY task, feature), 0) AS fill_value,
           coalesce(value, fill_value) AS filled
    FROM inputs JOIN (${time_split_summary}) USING (task)
)
SELECT task, feature, count(*) FILTER (is_train AND was_null) AS train_nulls, fill_value,
       avg(filled) FILTER (is_train) AS center,
       coalesce(nullif(stddev_pop(filled) FILTER (is_train), 0), 1) AS spread,
       (min(filled) FILTER (NOT is_train) - center) / spread AS test_min,
       (max(filled) FILTER (NOT is_train) - center) / spread AS test_max
FROM filled
GROUP BY task, feature, fill_value
