SELECT project, priority, sla_expected_hours, count(*) AS row_count,
    100 * avg(sla_met::INTEGER) AS compliance_pct,
    ceil(list_sort(list(resolution_hours))[(9 * count(*) + 9) // 10])::BIGINT AS attainable_hours
FROM {{gold_rows}}
WHERE sla_expected_hours IS NOT NULL AND created_at < resolved_at
GROUP BY project, priority, sla_expected_hours
