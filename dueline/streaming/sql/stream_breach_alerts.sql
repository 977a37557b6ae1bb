WITH records AS (
    SELECT *,
        coalesce(
            lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at, update_id),
            max(updated_at) OVER ()
        ) AS force_ends
    FROM {{distinct_updates}}
)
SELECT id, created_at, priority, due_at, greatest(due_at, updated_at) AS alert_at
FROM {{pair_deadlines}}
WHERE id IS NOT NULL AND NOT is_deleted AND resolved_at IS NULL AND due_at IS NOT NULL
    AND alert_at < force_ends
QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY alert_at) = 1
