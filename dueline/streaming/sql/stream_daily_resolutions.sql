WITH records AS (SELECT * FROM issue_updates WHERE id IS NOT NULL AND NOT is_deleted),
resolutions AS (
    SELECT * FROM {{scored_rows}}
    QUALIFY row_number() OVER (
        PARTITION BY id, created_at, resolved_at ORDER BY updated_at, update_id
    ) = 1
)
SELECT resolved_at::DATE AS resolved_date, priority, count(*) AS resolution_count,
    count(*) FILTER (sla_met) AS met_count, sum(hundredths) / 100 AS total_hours
FROM resolutions
GROUP BY ALL
