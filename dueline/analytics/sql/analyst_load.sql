WITH spells AS MATERIALIZED (
    SELECT DISTINCT assignee_id, id, created_at, resolved_at
    FROM {{gold_rows}}
    WHERE assignee_id IS NOT NULL AND id IS NOT NULL AND created_at < resolved_at
), pieces AS (
    SELECT assignee_id, cut AS span_start,
        lead(cut) OVER (PARTITION BY assignee_id ORDER BY cut) AS span_end
    FROM (SELECT DISTINCT assignee_id, unnest([created_at, resolved_at]) AS cut FROM spells)
), spans AS (
    SELECT pieces.*, count(*) AS running, count(*) FILTER (created_at = span_start) AS started
    FROM pieces
    JOIN spells
        ON spells.assignee_id = pieces.assignee_id
            AND created_at <= span_start AND span_start < resolved_at
    GROUP BY ALL
)
SELECT assignee_id, sum(started)::BIGINT AS spell_count, max(running) AS peak_open,
    first(span_start ORDER BY running DESC, span_start) AS peak_at,
    round_even(sum(business_micros) / 36000000, 0) / 100 AS busy_hours
FROM {{standard_time}}
GROUP BY assignee_id
