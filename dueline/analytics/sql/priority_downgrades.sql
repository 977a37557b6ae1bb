WITH tightest AS (
    WITH records AS (SELECT * FROM issue_updates)
    SELECT id, min(sla_expected_hours) AS tightest_target_hours FROM {{pair_rows}} GROUP BY id
), records AS (
    SELECT * FROM {{latest_updates}} WHERE NOT is_deleted
)
SELECT DISTINCT id, pair_pos, project, priority, resolution_hours, sla_expected_hours,
    tightest_target_hours
FROM {{scored_rows}} JOIN tightest USING (id)
WHERE sla_met AND resolution_hours > tightest_target_hours
