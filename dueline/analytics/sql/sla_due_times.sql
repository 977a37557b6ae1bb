WITH records AS (SELECT * FROM issues)
SELECT record_no, pair_pos, id, priority, created_at, sla_expected_hours, due_at
FROM {{pair_deadlines}}
WHERE created_at IS NOT NULL AND sla_expected_hours IS NOT NULL
