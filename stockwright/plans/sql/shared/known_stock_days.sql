-- Each stock day of a known part once, with the part's master data.
known_stock_days AS (
    SELECT * FROM (SELECT DISTINCT * FROM inventory) JOIN parts USING (part_id)
)
