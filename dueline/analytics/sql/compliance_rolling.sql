SELECT project, window_end, count(*) AS row_count, count(*) FILTER (sla_met) AS met_count,
    100 * met_count / row_count AS compliance_pct, avg(hundredths) / 100 AS avg_hours
FROM (
    SELECT project, sla_met, hundredths,
        resolved_at::DATE + unnest(range(28))::INTEGER AS window_end
    FROM {{gold_rows}}
)
GROUP BY project, window_end
