SELECT 'supplier_performance' AS view_name, count(*) AS row_count,
       coalesce(sum(total_orders), 0)::BIGINT AS measure_total
FROM (${supplier_performance})
UNION ALL
SELECT 'monthly_supplier_delivery', count(*), coalesce(sum(delivered_orders), 0)::BIGINT
FROM (${monthly_supplier_delivery})
UNION ALL
SELECT 'inventory_summary', count(*), coalesce(sum(safety_stock_days), 0)::BIGINT
FROM (${inventory_summary})
