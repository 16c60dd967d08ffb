WITH ${last_changes}
SELECT DISTINCT *, NULL::BIGINT AS last_change_id FROM purchase_orders ANTI JOIN last_changes USING (po_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, recorded_at, is_deleted), change_id FROM last_changes WHERE NOT is_deleted
