WITH RECURSIVE ${movements},
watched AS (
    SELECT part_id, safety_stock, max(stock_date) AS book_end, arg_max(closing_stock, stock_date) AS stock
    FROM inventory JOIN parts USING (part_id)
    GROUP BY ALL
), steps AS (
    SELECT *, row_number() OVER (PARTITION BY part_id ORDER BY moved_at, movement_id) AS step
    FROM movements JOIN watched USING (part_id)
    WHERE stock_date > book_end
), balances AS (
    SELECT part_id, 0::BIGINT AS step, NULL::BIGINT AS stock_before, stock::BIGINT AS stock_after FROM watched
    UNION ALL
    SELECT steps.part_id, steps.step, stock_after, greatest(stock_after + received - consumed, 0)
    FROM balances JOIN steps ON steps.part_id = balances.part_id AND steps.step = balances.step + 1
)
SELECT movement_id, part_id, timezone('UTC', moved_at) AS moved_at, stock_before, stock_after, safety_stock
FROM balances JOIN steps USING (part_id, step)
WHERE stock_before > safety_stock AND stock_after <= safety_stock
