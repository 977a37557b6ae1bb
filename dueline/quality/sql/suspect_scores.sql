SELECT project, count(*) AS row_count,
    count(*) FILTER (created_at IS NULL) AS no_start_count,
    count(*) FILTER (created_at >= resolved_at) AS reversed_count,
    count(*) FILTER (sla_expected_hours IS NULL) AS no_target_count,
    count(*) FILTER (is_sound) AS sound_count,
    100 * avg(sla_met::INTEGER) AS reported_pct,
    100 * avg(sla_met::INTEGER) FILTER (is_sound) AS sound_pct
FROM (
    SELECT *, created_at < resolved_at AND sla_expected_hours IS NOT NULL AS is_sound
    FROM {{gold_rows}}
)
GROUP BY project
