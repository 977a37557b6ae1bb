WITH records AS (SELECT * FROM {{delivered_records}} WHERE is_current)
SELECT file_name, record_pos, assignee_pos, pair_pos, id, issue_type, status, priority, assignee_id,
    assignee_name, assignee_email, created_at, resolved_at
FROM {{flat_rows}}
