-- The records of all deliveries, as JSON and with the typed fields that scoring needs.
SELECT *,
    record ->> '$.id' AS id,
    record ->> '$.issue_type' AS issue_type,
    record ->> '$.status' AS status,
    record ->> '$.priority' AS priority,
    CASE WHEN json_type(record, '$.assignee') = 'ARRAY' THEN list_transform(
        json_extract(record, '$.assignee[*]'),
        lambda a: {id: a ->> '$.id', name: a ->> '$.name', email: a ->> '$.email'}
    ) END AS assignee,
    CASE WHEN json_type(record, '$.timestamps') = 'ARRAY' THEN list_transform(
        json_extract(record, '$.timestamps[*]'),
        lambda t: {created_at: t ->> '$.created_at', resolved_at: t ->> '$.resolved_at'}
    ) END AS timestamps
FROM (
    SELECT file_id, file_name, exported_at, is_current,
        generate_subscripts(items, 1)::INTEGER AS record_pos, unnest(items) AS record
    FROM {{parsed_deliveries}}
)
