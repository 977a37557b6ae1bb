-- The two reports, with the exports and the refreshed calendar standing in for the stored tables.
WITH calendar AS MATERIALIZED {{refreshed_holidays}}
SELECT * FROM (
    WITH holidays AS (SELECT * FROM calendar),
    issues AS (SELECT * EXCLUDE (record) FROM {{delivered_records}} WHERE is_current)
    SELECT 'analyst' AS report, report_row, assignee_id AS group_key, assignee_name,
        issues_quantity, avg_sla_hours
    FROM {{avg_sla_by_analyst}}
    UNION ALL
    SELECT 'issue_type', report_row, issue_type, NULL, issues_quantity, avg_sla_hours
    FROM {{avg_sla_by_issue_type}}
)
