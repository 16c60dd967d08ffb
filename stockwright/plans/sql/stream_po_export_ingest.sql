WITH ${parsed_lines}
SELECT * EXCLUDE (line_id, file_name, parse_status), file_name, line_id,
       count(*) OVER (PARTITION BY po_id) AS times_seen
FROM parsed_lines
WHERE po_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY po_id)
