WITH ${loaded_tables}, ${parsed_lines},
judged AS (
    SELECT *,
           CASE WHEN parse_status = 'malformed' THEN 'malformed'
                WHEN ${order_is_valid} IS NOT TRUE THEN 'invalid'
                WHEN supplier_id NOT IN (SELECT supplier_id FROM loaded_suppliers)
                  OR part_id NOT IN (SELECT part_id FROM loaded_parts) THEN 'orphan'
                WHEN po_id IN (SELECT po_id FROM loaded_purchase_orders) THEN 'duplicate' END AS rejection
    FROM parsed_lines
), outcomes AS (
    SELECT file_name,
           coalesce(rejection, if(line_id = min(line_id) OVER (PARTITION BY po_id, rejection), 'appended', 'duplicate'))
               AS outcome
    FROM judged
)
SELECT file_name, count(*) AS lines_read,
       count(*) FILTER (outcome = 'malformed') AS malformed_lines,
       count(*) FILTER (outcome = 'invalid') AS invalid_lines,
       count(*) FILTER (outcome = 'orphan') AS orphan_lines,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_lines,
       count(*) FILTER (outcome = 'appended') AS appended_lines
FROM outcomes
GROUP BY file_name
