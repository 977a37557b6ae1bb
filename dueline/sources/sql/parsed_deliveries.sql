-- Every delivery with its layout, its bad lines and its records.
WITH classified AS (
    SELECT * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at),
        row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC, file_id DESC) = 1
            AS is_current,
        CASE
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'lines'
            WHEN json_type(body) = 'ARRAY' THEN 'array'
            WHEN json_type(body) = 'OBJECT' THEN 'envelope'
            ELSE 'lines'
        END AS layout
    FROM export_files
), split AS (
    SELECT *,
        CASE WHEN layout = 'lines' THEN list_filter(
            list_transform(
                string_split(body, chr(10)),
                lambda text, place: {line_no: place, line_text: regexp_replace(text, '\r$', '')}
            ),
            lambda line: NOT regexp_full_match(line.line_text, '[ \t]*')
        ) ELSE [] END AS lines,
        list_filter(lines, lambda line: NOT json_valid(line.line_text)) AS bad_lines
    FROM classified
)
SELECT * EXCLUDE (body, lines),
    CASE
        WHEN layout = 'array' THEN json_extract(body, '$[*]')
        WHEN layout = 'envelope' THEN json_extract(body, '$.issues[*]')
        WHEN len(bad_lines) = 0 THEN list_transform(lines, lambda line: line.line_text::JSON)
        ELSE []
    END AS items
FROM split
