SELECT priority, issue_type, count(*) AS row_count,
    quantile_cont(resolution_hours, 0.5) AS p50_hours,
    quantile_cont(resolution_hours, 0.9) AS p90_hours,
    quantile_cont(resolution_hours, 0.95) AS p95_hours,
    quantile_cont(resolution_hours, 0.99) AS p99_hours,
    max(resolution_hours) AS max_hours
FROM {{gold_rows}}
GROUP BY priority, issue_type
