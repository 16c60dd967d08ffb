-- Each receipt or issue with a quantity once, with its UTC day.
movements AS (
    SELECT DISTINCT movement_id, part_id, moved_at, recorded_at,
           timezone('UTC', moved_at)::DATE AS stock_date,
           if(movement_type = 'receipt', quantity, 0)::BIGINT AS received,
           if(movement_type = 'issue', quantity, 0)::BIGINT AS consumed
    FROM stock_movements
    WHERE movement_type IN ('receipt', 'issue') AND quantity IS NOT NULL
)
