-- Each extract narrowed to its valid rows, then to those with loaded masters, then to one row per key.
loaded_suppliers AS (
    SELECT * FROM suppliers
    WHERE length(supplier_id) <= 20 AND length(supplier_name) <= 150
      AND length(country) <= 80 AND length(region) <= 80 AND length(supplier_category) <= 80
), valid_parts AS (
    SELECT * FROM parts
    WHERE length(part_id) <= 20 AND length(part_name) <= 150 AND length(category) <= 80
      AND part_type IN ('raw_material', 'component', 'subassembly', 'assembly', 'finished_good')
      AND unit_cost >= 0 AND lead_time_days >= 0 AND safety_stock >= 0 AND length(coalesce(supplier_id, '')) <= 20
), loaded_parts AS (
    SELECT * FROM valid_parts WHERE supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM loaded_suppliers)
), valid_bom AS (
    SELECT * FROM bom
    WHERE length(parent_part_id) <= 20 AND length(child_part_id) <= 20
      AND quantity_required > 0 AND parent_part_id <> child_part_id
), linked_bom AS (
    SELECT * FROM valid_bom
    WHERE parent_part_id IN (SELECT part_id FROM loaded_parts) AND child_part_id IN (SELECT part_id FROM loaded_parts)
), valid_purchase_orders AS (
    SELECT * FROM purchase_orders WHERE ${order_is_valid}
), linked_purchase_orders AS (
    SELECT * FROM valid_purchase_orders
    SEMI JOIN loaded_suppliers USING (supplier_id) SEMI JOIN loaded_parts USING (part_id)
), loaded_purchase_orders AS (
    SELECT DISTINCT * FROM linked_purchase_orders
), valid_inventory AS (
    SELECT * FROM inventory
    WHERE length(part_id) <= 20 AND stock_date IS NOT NULL
      AND opening_stock >= 0 AND received_quantity >= 0 AND consumed_quantity >= 0 AND closing_stock >= 0
), linked_inventory AS (
    SELECT * FROM valid_inventory SEMI JOIN loaded_parts USING (part_id)
), valid_sales_orders AS (
    SELECT * FROM sales_orders
    WHERE length(order_id) <= 30 AND length(product_id) <= 20 AND order_date IS NOT NULL AND quantity > 0
), linked_sales_orders AS (
    SELECT * FROM valid_sales_orders WHERE product_id IN (SELECT part_id FROM loaded_parts)
)
