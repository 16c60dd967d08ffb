WITH ${known_stock_days},
last_day AS (SELECT * FROM known_stock_days WHERE stock_date = (SELECT max(stock_date) FROM inventory)),
history AS (
    SELECT part_id,
           coalesce(avg(consumed_quantity), (SELECT median(consumed_quantity) FROM last_day)) AS demand_avg_7d,
           coalesce(stddev_samp(consumed_quantity), 0) AS demand_std_7d,
           coalesce(avg(received_quantity), (SELECT median(received_quantity) FROM last_day)) AS receipt_avg_14d
    FROM known_stock_days
    GROUP BY part_id
)
SELECT part_id, stock_date, category, closing_stock, safety_stock, lead_time_days,
       demand_avg_7d, demand_std_7d, receipt_avg_14d, ${derived_stock_inputs}
FROM last_day JOIN history USING (part_id)
