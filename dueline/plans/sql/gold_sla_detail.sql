SELECT
    row_number() OVER (
        ORDER BY assignee_id NULLS LAST, resolved_at, id NULLS LAST, record_no, assignee_pos,
            pair_pos
    ) AS listing_row,
    id, issue_type, assignee_id, assignee_name, priority, created_at, resolved_at,
    resolution_hours, sla_expected_hours, sla_met
FROM {{gold_rows}}
