WITH ${parsed_lines}
SELECT * EXCLUDE (file_name) FROM parsed_lines
