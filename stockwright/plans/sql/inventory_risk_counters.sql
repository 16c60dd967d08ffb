SELECT count(*) AS parts_tracked,
       count(*) FILTER (stockout_days > 0) AS parts_with_stockouts,
       count(*) FILTER (safety_stock_days > 0) AS parts_with_breaches
FROM (${inventory_summary})
