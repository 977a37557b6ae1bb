WITH per_issue AS (
    SELECT *, (hundredths - 100 * sla_expected_hours) / 100 AS overrun_hours
    FROM {{gold_rows}}
    WHERE id IS NOT NULL AND sla_expected_hours IS NOT NULL AND NOT sla_met
    QUALIFY row_number() OVER (
        PARTITION BY project, id ORDER BY overrun_hours DESC, resolved_at, sla_expected_hours
    ) = 1
)
SELECT project,
    (row_number() OVER (PARTITION BY project ORDER BY overrun_hours DESC, id))::INTEGER
        AS breach_rank,
    id, priority, resolved_at, resolution_hours, overrun_hours
FROM per_issue
QUALIFY breach_rank <= 10
