WITH records AS (SELECT * FROM issues)
SELECT record_no, assignee_pos, pair_pos, project, id, issue_type, status, priority, assignee_id,
    assignee_name, assignee_email, created_at, resolved_at
FROM {{flat_rows}}
