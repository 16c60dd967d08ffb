WITH newest AS (
    SELECT *, (row_number() OVER (ORDER BY order_date DESC, po_id))::INT AS list_rank
    FROM (SELECT DISTINCT * FROM purchase_orders WHERE status = 'open')
    QUALIFY list_rank <= 200
)
SELECT list_rank, po_id, order_date, newest.supplier_id, part_id, quantity, unit_price, category, lead_time_days,
       concat_ws(' · ', po_id, supplier_name, part_id) AS label
FROM newest JOIN suppliers USING (supplier_id) JOIN parts USING (part_id)
