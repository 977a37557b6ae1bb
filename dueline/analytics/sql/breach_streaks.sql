WITH resolutions AS (
    SELECT assignee_id, id, resolved_at, bool_or(NOT sla_met) AS is_breach
    FROM {{gold_rows}}
    WHERE assignee_id IS NOT NULL AND id IS NOT NULL AND sla_expected_hours IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY assignee_id ORDER BY resolved_at, id)
            - row_number() OVER (PARTITION BY assignee_id, is_breach ORDER BY resolved_at, id)
            AS island
    FROM resolutions
)
SELECT assignee_id, row_number() OVER (PARTITION BY assignee_id ORDER BY island) AS streak_no,
    count(*) AS streak_length, min(resolved_at) AS first_resolved_at,
    max(resolved_at) AS last_resolved_at
FROM islands
WHERE is_breach
GROUP BY assignee_id, island
HAVING count(*) >= 3
