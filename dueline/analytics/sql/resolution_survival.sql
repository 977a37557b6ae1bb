WITH records AS (SELECT * FROM issues),
spans AS (
    SELECT priority, coalesce(resolved_at <= TIMESTAMP '2026-07-01', false) AS is_resolved,
        created_at AS span_start,
        CASE WHEN is_resolved THEN resolved_at ELSE TIMESTAMP '2026-07-01' END AS span_end
    FROM {{pair_rows}}
    WHERE sla_expected_hours IS NOT NULL AND created_at < TIMESTAMP '2026-07-01'
), endings AS (
    SELECT priority, ceil(span_hours)::BIGINT AS business_hour,
        (sum(count(*)) OVER (PARTITION BY priority ORDER BY business_hour DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_resolved) AS resolved_count,
        count(*) FILTER (NOT is_resolved) AS censored_count
    FROM {{standard_time}}
    GROUP BY priority, business_hour
)
SELECT *,
    product(1 - resolved_count / at_risk) OVER (PARTITION BY priority ORDER BY business_hour)
        AS unresolved_share
FROM endings
