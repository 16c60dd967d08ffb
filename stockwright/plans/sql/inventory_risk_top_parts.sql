WITH worst AS (
    SELECT *, (row_number() OVER (ORDER BY stockout_days DESC, safety_stock_days DESC, part_id))::INT AS list_rank
    FROM (${inventory_summary})
    QUALIFY list_rank <= 15
)
SELECT list_rank, part_id, part_name,
       unnest(['stockout_days', 'safety_stock_days']) AS measure,
       unnest([stockout_days, safety_stock_days]) AS day_count
FROM worst
