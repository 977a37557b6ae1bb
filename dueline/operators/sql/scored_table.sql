-- The columns of the Silver table, for the relation "records".
SELECT id, issue_type, status, priority, assignee_id, assignee_name, assignee_email, created_at,
    resolved_at, resolution_hours, resolution_days, sla_expected_hours, sla_met
FROM {{scored_rows}}
