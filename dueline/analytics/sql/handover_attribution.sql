WITH records AS {{current_records}},
history AS MATERIALIZED {{issue_history}},
holdings AS (
    SELECT id, lead_assignee_id AS holder, valid_from, valid_to FROM history
    UNION ALL
    SELECT id, if(record_no IS NULL, lead_assignee_id, assignee[1].id), NULL, valid_from
    FROM {{latest_records}} FULL JOIN (SELECT * FROM history WHERE version_no = 1) USING (id)
), judged AS (
    WITH spans AS (
        SELECT *, created_at AS span_start, resolved_at AS span_end
        FROM {{pair_deadlines}}
        WHERE created_at < resolved_at
    )
    SELECT id, created_at, resolved_at, due_at, business_micros AS whole,
        span_hours > sla_expected_hours AS is_breach
    FROM {{standard_time}}
), spans AS (
    SELECT *, greatest(created_at, valid_from) AS span_start,
        least(resolved_at, valid_to) AS span_end
    FROM judged JOIN holdings USING (id)
)
SELECT holder AS assignee_id,
    sum(business_micros) / 3600000000 AS held_hours,
    sum(if(valid_to IS NULL, whole, 0)) / 3600000000 AS final_hours,
    count(*) FILTER (
        is_breach AND coalesce(valid_from <= due_at, true) AND coalesce(due_at < valid_to, true)
    ) AS breach_count
FROM {{standard_time}}
GROUP BY holder
HAVING held_hours > 0 OR final_hours > 0 OR breach_count > 0
