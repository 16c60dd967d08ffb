-- Every walk down the usable links that holds no id twice, and those of them that end at a known part.
links AS (
    SELECT parent_part_id AS parent, child_part_id AS child, max(quantity_required) AS quantity
    FROM bom
    WHERE parent_part_id <> child_part_id AND quantity_required > 0
    GROUP BY ALL
), products AS (
    -- The product along a walk is digits * 10 ^ exponent, with trailing zeros moved into the exponent.
    SELECT [parent, child] AS ids, (quantity * 1000)::HUGEINT AS digits, -3::BIGINT AS exponent FROM links
    UNION ALL
    SELECT list_append(ids, child), rtrim(multiplied, '0')::HUGEINT,
           exponent - 3 + length(multiplied) - length(rtrim(multiplied, '0'))
    FROM (SELECT *, (digits * (quantity * 1000)::HUGEINT)::VARCHAR AS multiplied
          FROM products JOIN links ON parent = ids[-1])
    WHERE NOT list_contains(ids, child)
), walks AS (
    SELECT ids, (digits || 'e' || exponent)::DECIMAL(38, 15) AS quantity FROM products
), paths AS (
    SELECT ids[1] AS root_part_id, (len(ids) - 1)::INT AS level, ids, quantity, parts.*,
           round(quantity * unit_cost, 2)::DECIMAL(38, 2) AS cost
    FROM walks JOIN parts ON part_id = ids[-1]
), roots AS (
    SELECT part_id AS root_part_id, part_type = 'finished_good' AS is_product
    FROM parts
    WHERE part_type IN ('finished_good', 'assembly', 'subassembly')
)
