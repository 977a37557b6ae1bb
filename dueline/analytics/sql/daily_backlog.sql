WITH records AS (SELECT * FROM issues),
days AS (
    SELECT project, created_at::DATE AS created, resolved_at::DATE AS resolved, due_at::DATE AS due,
        unnest(generate_series(DATE '2023-10-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM {{pair_deadlines}}
    WHERE created_at IS NOT NULL AND (resolved_at IS NULL OR resolved_at >= created_at)
)
SELECT project, day AS backlog_date,
    count(*) FILTER (created = day) AS opened_count,
    count(*) FILTER (resolved = day) AS resolved_count,
    count(*) FILTER (created <= day AND (resolved IS NULL OR resolved > day)) AS open_count,
    count(*) FILTER (due <= day AND (resolved IS NULL OR resolved > day)) AS overdue_count
FROM days
GROUP BY project, day
