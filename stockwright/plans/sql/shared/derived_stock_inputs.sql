if(demand_avg_7d IS NULL, NULL, closing_stock / greatest(demand_avg_7d, 1)) AS days_of_cover,
closing_stock::BIGINT - safety_stock AS safety_stock_gap,
month(stock_date)::INT AS month,
(isodow(stock_date) - 1)::INT AS day_of_week
