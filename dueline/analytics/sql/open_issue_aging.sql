WITH records AS (SELECT * FROM issues),
spans AS (
    SELECT *, created_at AS span_start, TIMESTAMP '2026-07-01' AS span_end
    FROM {{pair_rows}}
    WHERE created_at < span_end AND (resolved_at IS NULL OR resolved_at > span_end)
)
SELECT record_no, pair_pos, id, project, priority, span_hours AS age_hours,
    (sla_expected_hours * 100 - hundredths) / 100 AS remaining_hours,
    span_hours > sla_expected_hours AS is_breached
FROM {{standard_time}}
