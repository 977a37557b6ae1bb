SELECT file_id, line.line_no::INTEGER AS line_no, file_name, line.line_text
FROM (SELECT file_id, file_name, unnest(bad_lines) AS line FROM {{parsed_deliveries}})
