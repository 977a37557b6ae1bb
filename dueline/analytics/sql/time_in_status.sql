WITH spans AS (
    SELECT *, valid_from AS span_start,
        coalesce(valid_to, (SELECT max(updated_at) FROM {{distinct_updates}})) AS span_end
    FROM {{issue_history}}
    WHERE NOT is_deleted
)
SELECT status, priority, count(*) AS version_count, count(DISTINCT id) AS issue_count,
    sum(business_micros) / 3600000000 AS business_hours,
    business_hours / issue_count AS hours_per_issue
FROM {{standard_time}}
GROUP BY status, priority
