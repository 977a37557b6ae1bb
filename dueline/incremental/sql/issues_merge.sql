SELECT id, record_no, update_id, project, issue_type, status, priority,
    len(assignee)::INTEGER AS assignee_count, len(timestamps)::INTEGER AS pair_count
FROM {{current_records}}
