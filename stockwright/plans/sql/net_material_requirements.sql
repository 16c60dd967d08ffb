-- Every id's requirement is worked out again from its parents' until nothing changes.
WITH RECURSIVE tangles AS (${bom_cycle_parts}),
links AS (
    SELECT parent_part_id AS parent, child_part_id AS part_id, max(quantity_required) AS quantity
    FROM bom LEFT JOIN tangles AS up ON up.part_id = parent_part_id
             LEFT JOIN tangles AS down ON down.part_id = child_part_id
    WHERE parent_part_id <> child_part_id AND quantity_required > 0 AND (up.cycle_group = down.cycle_group) IS NOT TRUE
    GROUP BY ALL
), positions AS (
    SELECT part_id, coalesce(sum(sold), 0)::BIGINT AS sales_demand, greatest(max(safety_stock), 0) AS safety_stock,
           greatest(arg_max(closing_stock, stock_date), 0) AS on_hand, coalesce(sum(due), 0)::BIGINT AS on_order
    FROM (
        SELECT part_id, safety_stock FROM parts
        UNION ALL BY NAME SELECT part_id FROM links
        UNION ALL BY NAME SELECT part_id, closing_stock, stock_date FROM inventory
        UNION ALL BY NAME
        SELECT DISTINCT order_id, product_id AS part_id, quantity AS sold FROM sales_orders
        WHERE quantity > 0 AND (SELECT max(stock_date) FROM inventory) - order_date BETWEEN 0 AND 13
        UNION ALL BY NAME
        SELECT DISTINCT po_id, part_id, quantity AS due FROM purchase_orders
        WHERE quantity > 0 AND status = 'open'
          AND promised_date - (SELECT max(stock_date) FROM inventory) BETWEEN 1 AND 14
    )
    GROUP BY part_id
), passes AS (
    SELECT 0 AS pass, part_id, 0::DECIMAL(38, 3) AS dependent_demand, 0::DECIMAL(38, 0) AS net_requirement,
           true AS changed
    FROM positions
    UNION ALL
    SELECT pass + 1, part_id, coalesce(used, 0) AS needed,
           greatest(ceil(sales_demand + needed + safety_stock - on_hand - on_order), 0) AS net, net <> net_requirement
    FROM passes JOIN positions USING (part_id) LEFT JOIN (
        SELECT links.part_id, sum(net_requirement * quantity) AS used FROM links JOIN passes ON passes.part_id = parent
        GROUP BY ALL
    ) USING (part_id)
    WHERE (SELECT bool_or(changed) FROM passes)
)
SELECT part_id, sales_demand, dependent_demand, safety_stock, on_hand, on_order, net_requirement
FROM passes JOIN positions USING (part_id) SEMI JOIN parts USING (part_id)
WHERE pass = (SELECT max(pass) FROM passes)
