SELECT priority, count(id) AS total_issues, count(*) FILTER (sla_met) AS met_sla,
    round_even(met_sla / count(*) * 100 * 100, 0) / 100 AS sla_compliance_pct
FROM {{silver_rows}}
WHERE priority IS NOT NULL
GROUP BY priority
ORDER BY priority
