SELECT file_id, file_name, layout, len(bad_lines) AS bad_line_count,
    len(bad_lines) = 0 AS is_accepted, len(items) AS record_count, is_current
FROM {{parsed_deliveries}}
