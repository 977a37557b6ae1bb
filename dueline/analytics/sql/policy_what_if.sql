WITH scheduled_spans AS (
    SELECT priority, created_at AS span_start, resolved_at AS span_end,
        unnest([8, 9, 6]) AS open_hour, unnest([18, 17, 22]) AS close_hour,
        {{standard_days_off}} AS days_off
    FROM {{gold_rows}}
    WHERE sla_expected_hours IS NOT NULL
), trials AS (
    SELECT priority, open_hour AS work_start_hour, close_hour AS work_end_hour, span_hours,
        unnest(generate_series(8, 240, 8))::INTEGER AS target_hours
    FROM {{worked_time}}
)
SELECT priority, work_start_hour, work_end_hour, target_hours, count(*) AS row_count,
    count(*) FILTER (span_hours <= target_hours) AS met_count,
    100 * met_count / row_count AS compliance_pct
FROM trials
GROUP BY priority, work_start_hour, work_end_hour, target_hours
