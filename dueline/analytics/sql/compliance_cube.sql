SELECT grouping(project, priority, issue_type)::INTEGER AS rollup_level,
    project, priority, issue_type, count(*) AS row_count, count(DISTINCT id) AS distinct_issues,
    count(*) FILTER (sla_met) AS met_count, 100 * met_count / row_count AS compliance_pct,
    avg(hundredths) / 100 AS avg_hours
FROM {{gold_rows}}
GROUP BY CUBE (project, priority, issue_type)
HAVING count(*) > 0
