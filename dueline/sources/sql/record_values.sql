-- Every value that is no object in the current records, under its dotted path.
WITH RECURSIVE nodes AS (
    SELECT file_name, exported_at, record_pos, NULL::VARCHAR AS path, record AS node
    FROM {{delivered_records}}
    WHERE is_current
    UNION ALL
    SELECT file_name, exported_at, record_pos, concat_ws('.', path, unnest(json_keys(node))),
        unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT file_name, record_pos, path,
    CASE json_type(node)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS value_type,
    CASE WHEN value_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE WHEN value_type = 'number' THEN node::DOUBLE END AS number_value,
    CASE WHEN value_type = 'list' THEN json_array_length(node)::INTEGER END AS list_length,
    exported_at
FROM nodes
WHERE path IS NOT NULL AND json_type(node) <> 'OBJECT'
