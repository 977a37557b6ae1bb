WITH records AS {{latest_records}},
cycles AS (
    SELECT DISTINCT id, project, issue_type, created_at, resolved_at
    FROM {{pair_rows}}
    WHERE created_at IS NOT NULL
), spans AS (
    SELECT *, created_at AS span_start, resolved_at AS span_end,
        EXISTS (
            SELECT 1 FROM cycles AS other
            WHERE other.id = cycles.id AND other.created_at < cycles.created_at
                AND other.resolved_at <= cycles.created_at
        ) AS is_reopening
    FROM cycles
)
SELECT project, issue_type, count(DISTINCT id) AS issue_count,
    count(DISTINCT id) FILTER (is_reopening) AS reopened_count,
    count(*) FILTER (is_reopening) AS reopening_count,
    100 * reopened_count / issue_count AS reopen_pct,
    coalesce(sum(hundredths) FILTER (is_reopening), 0) / 100 AS rework_hours
FROM {{standard_time}}
GROUP BY project, issue_type
