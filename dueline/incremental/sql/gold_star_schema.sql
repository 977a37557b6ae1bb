WITH facts AS (
    (WITH records AS {{latest_records}} SELECT *, false AS is_final FROM {{scored_rows}})
    UNION ALL BY NAME
    (WITH records AS {{current_records}} SELECT *, true AS is_final FROM {{scored_rows}})
), flagged AS (
    SELECT *,
        bool_and(is_final) OVER (PARTITION BY assignee_id, assignee_name, assignee_email)
            AS analyst_is_new,
        bool_and(is_final) OVER (PARTITION BY project, issue_type, status, priority)
            AS category_is_new
    FROM facts
    WHERE status <> 'Open'
)
SELECT id, assignee_pos, pair_pos,
    dense_rank() OVER (
        ORDER BY analyst_is_new, assignee_id NULLS FIRST, assignee_name NULLS FIRST,
            assignee_email NULLS FIRST
    ) AS analyst_key,
    assignee_id, assignee_name, assignee_email, analyst_is_new,
    dense_rank() OVER (
        ORDER BY category_is_new, project NULLS FIRST, issue_type NULLS FIRST, status NULLS FIRST,
            priority NULLS FIRST
    ) AS category_key,
    project, issue_type, status, priority, category_is_new,
    created_at, resolved_at, resolution_hours, sla_expected_hours, sla_met
FROM flagged
QUALIFY is_final
