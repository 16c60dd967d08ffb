-- The newest change of each order in the feed.
last_changes AS (
    SELECT * FROM po_changes
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC, change_id DESC) = 1
)
