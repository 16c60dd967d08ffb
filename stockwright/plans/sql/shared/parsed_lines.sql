-- The export lines other than headers and empty ones, cut into fields and typed.
cut_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){9}') AS has_nine_fields,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM po_export_lines
    WHERE line_no <> 1 AND line_text <> ''
), sound_lines AS (
    SELECT line_id, file_name,
           if(has_nine_fields
              AND regexp_full_match(coalesce(fields[7], '0'), '-?[0-9]{1,9}')
              AND regexp_full_match(coalesce(fields[8], '0'), '-?[0-9]{1,10}(\.[0-9]{1,2})?'), fields, NULL) AS f,
           [if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001', try_cast(text AS DATE), NULL)
            FOR text IN f[4:6]] AS dates
    FROM cut_lines
), parsed_lines AS (
    SELECT line_id, file_name,
           CASE WHEN f IS NULL THEN 'malformed'
                WHEN list_count(dates) < list_count(f[4:6]) THEN 'bad_date'
                ELSE 'ok' END AS parse_status,
           f[1] AS po_id, f[2] AS supplier_id, f[3] AS part_id,
           dates[1] AS order_date, dates[2] AS promised_date, dates[3] AS actual_delivery_date,
           f[7]::INT AS quantity, f[8]::DECIMAL(12, 2) AS unit_price, f[9] AS status
    FROM sound_lines
)
