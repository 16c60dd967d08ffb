(length(po_id) <= 30 AND length(supplier_id) <= 20 AND length(part_id) <= 20
 AND promised_date >= order_date AND coalesce(actual_delivery_date, order_date) >= order_date
 AND quantity > 0 AND unit_price >= 0 AND status IN ('delivered', 'open', 'cancelled'))
