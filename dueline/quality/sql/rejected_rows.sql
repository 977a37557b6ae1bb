WITH records AS (SELECT * FROM issues)
SELECT record_no, assignee_pos, pair_pos, id, status, pair.resolved_at AS raw_resolved_at,
    CASE WHEN resolved_at IS NULL THEN 'silver' ELSE 'gold' END AS layer,
    CASE
        WHEN coalesce(len(timestamps), 0) = 0 THEN 'no_timestamps'
        WHEN pair.resolved_at IS NULL THEN 'unresolved'
        WHEN resolved_at IS NULL THEN 'invalid_resolved_at'
        WHEN status IS NULL THEN 'null_status'
        WHEN status = 'Open' THEN 'open_status'
    END AS reason
FROM {{flat_rows}}
WHERE reason IS NOT NULL
