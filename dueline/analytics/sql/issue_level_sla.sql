-- An issue's time is cut at every start and end, and a piece counts if any pair covers it.
WITH records AS (SELECT * FROM {{latest_records}} WHERE status <> 'Open'),
resolved AS MATERIALIZED (SELECT * FROM {{flat_rows}} WHERE resolved_at IS NOT NULL),
pieces AS (
    SELECT id, cut AS span_start, lead(cut) OVER (PARTITION BY id ORDER BY cut) AS span_end
    FROM (SELECT id, unnest([created_at, resolved_at]) AS cut FROM resolved)
), spans AS (
    SELECT * FROM pieces
    SEMI JOIN resolved
        ON resolved.id = pieces.id AND created_at <= span_start AND span_end <= resolved_at
), covered AS (
    SELECT id, round_even(sum(business_micros) / 36000000, 0) / 100 AS hours
    FROM {{standard_time}}
    GROUP BY id
)
SELECT id, priority, count(DISTINCT assignee_id)::INTEGER AS assignee_count,
    max(resolved_at) AS resolved_at, coalesce(hours, 0) AS resolution_hours,
    coalesce(coalesce(hours, 0) <= sla_expected_hours, false) AS sla_met
FROM resolved LEFT JOIN covered USING (id)
GROUP BY ALL
