WITH starts AS (
    SELECT *, assignee[1].id AS lead_assignee_id,
        json_array(status, priority, assignee[1].id, is_deleted) AS tracked
    FROM {{distinct_updates}}
    WHERE id IS NOT NULL
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY updated_at, update_id)
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, status, priority, lead_assignee_id,
    is_deleted, updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY id ORDER BY updated_at, update_id)
