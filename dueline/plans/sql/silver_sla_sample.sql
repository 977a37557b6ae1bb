SELECT (row_number() OVER (ORDER BY record_no, assignee_pos, pair_pos))::INTEGER AS sample_row,
    id, priority, assignee_id, resolution_hours, sla_expected_hours, sla_met
FROM {{silver_rows}}
QUALIFY sample_row <= 30
