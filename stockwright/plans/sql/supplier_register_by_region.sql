WITH scorecard AS (${supplier_performance}),
lists AS (
    SELECT 'all' AS scope, NULL AS list, * FROM scorecard
    UNION ALL
    SELECT 'region', region, * FROM scorecard WHERE region IS NOT NULL
)
SELECT scope, region,
       (row_number() OVER (PARTITION BY list ORDER BY on_time_rate_pct DESC, total_orders DESC, supplier_id))::INT
           AS list_rank,
       supplier_id, supplier_name, country, total_orders, on_time_rate_pct, avg_delay_days, reliability_percentile
FROM lists
QUALIFY list_rank <= 12
