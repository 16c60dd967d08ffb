WITH RECURSIVE ${movements},
period AS (
    SELECT (SELECT max(stock_date) FROM inventory) AS book_end,
           (SELECT max(timezone('UTC', moved_at)::DATE) FROM stock_movements) AS last_day
), flows AS (
    SELECT part_id, stock_date, sum(received)::BIGINT AS received, sum(consumed)::BIGINT AS consumed
    FROM movements
    WHERE stock_date > (SELECT book_end FROM period)
    GROUP BY ALL
), book AS (
    SELECT part_id, (SELECT book_end FROM period) AS stock_date, NULL::BIGINT AS opening_stock,
           0::BIGINT AS received_quantity, 0::BIGINT AS consumed_quantity, coalesce(stock, 0)::BIGINT AS closing_stock
    FROM (SELECT part_id, arg_max(closing_stock, stock_date) AS stock FROM inventory GROUP BY ALL)
    FULL JOIN (SELECT DISTINCT part_id FROM flows) USING (part_id)
    UNION ALL
    SELECT book.part_id, book.stock_date + 1, closing_stock, coalesce(received, 0), coalesce(consumed, 0),
           greatest(closing_stock + coalesce(received - consumed, 0), 0)
    FROM book LEFT JOIN flows ON flows.part_id = book.part_id AND flows.stock_date = book.stock_date + 1
    WHERE book.stock_date < (SELECT last_day FROM period)
)
SELECT * FROM book WHERE opening_stock IS NOT NULL
