SELECT file_name, record_pos, file_id, id, issue_type, status, priority,
    len(assignee)::INTEGER AS assignee_count, len(timestamps)::INTEGER AS pair_count
FROM {{delivered_records}}
WHERE is_current
