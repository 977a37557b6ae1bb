SELECT record_no, assignee_pos, pair_pos, gold.project, gold.priority, resolution_hours, target_id,
    coalesce(agreed.target_hours, sla_expected_hours) AS target_hours,
    coalesce(resolution_hours <= coalesce(agreed.target_hours, sla_expected_hours), false)
        AS sla_met
FROM {{gold_rows}} AS gold
LEFT JOIN sla_targets AS agreed
    ON agreed.project = gold.project AND agreed.priority = gold.priority
        AND valid_from <= coalesce(created_at, resolved_at)::DATE
QUALIFY row_number() OVER (
    PARTITION BY record_no, assignee_pos, pair_pos ORDER BY valid_from DESC, target_id DESC
) = 1
