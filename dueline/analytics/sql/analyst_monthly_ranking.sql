SELECT *,
    rank() OVER (PARTITION BY project, month_start ORDER BY compliance_pct DESC, avg_hours)
        AS analyst_rank,
    count(*) OVER (PARTITION BY project, month_start) AS analyst_count
FROM (
    SELECT project, date_trunc('month', resolved_at)::DATE AS month_start, assignee_id,
        count(*) AS row_count, 100 * count(*) FILTER (sla_met) / count(*) AS compliance_pct,
        sum(hundredths) / (100 * count(*)) AS avg_hours
    FROM {{gold_rows}}
    WHERE assignee_id IS NOT NULL
    GROUP BY ALL
)
