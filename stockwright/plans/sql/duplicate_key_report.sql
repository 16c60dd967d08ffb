WITH ${extract_rows}
SELECT table_name, key_1, key_2, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
       if(distinct_rows = 1, 'repeat', 'conflict') AS kind
FROM extract_rows
GROUP BY table_name, key_1, key_2
HAVING row_count > 1
