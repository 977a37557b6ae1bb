WITH answered_before AS (
    WITH records AS {{latest_records}}
    SELECT id FROM {{pair_rows}} WHERE status <> 'Open' OR resolved_at IS NOT NULL
), opened AS (
    WITH records AS {{current_records}}
    SELECT id, project, priority, min(created_at) AS span_start FROM {{pair_rows}} GROUP BY ALL
), responses AS (
    SELECT id, min(updated_at) AS responded_at
    FROM {{distinct_updates}}
    WHERE status <> 'Open' AND NOT is_deleted AND updated_at <= TIMESTAMP '2026-10-01'
    GROUP BY id
), spans AS (
    SELECT *, coalesce(responded_at, TIMESTAMP '2026-10-01') AS span_end
    FROM opened ANTI JOIN answered_before USING (id) LEFT JOIN responses USING (id)
    WHERE span_start IS NOT NULL
)
SELECT id, project, priority, span_start AS created_at, responded_at, span_hours AS wait_hours
FROM {{standard_time}}
