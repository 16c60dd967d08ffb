SELECT part_id, stock_date, history_rows,
       served.demand_avg_7d AS served_demand_avg, served.demand_std_7d AS served_demand_std,
       served.receipt_avg_14d AS served_receipt_avg, served.days_of_cover AS served_days_of_cover,
       trained.demand_avg_7d AS window_demand_avg, trained.demand_std_7d AS window_demand_std,
       trained.receipt_avg_14d AS window_receipt_avg, trained.days_of_cover AS window_days_of_cover
FROM (${stockout_serving_features}) AS served
JOIN (${stockout_training_features}) AS trained USING (part_id, stock_date)
JOIN (SELECT part_id, count(DISTINCT stock_date) AS history_rows FROM inventory GROUP BY ALL) USING (part_id)
