WITH records AS (SELECT * FROM {{latest_updates}} WHERE NOT is_deleted),
resolved AS (SELECT * FROM {{pair_rows}} WHERE resolved_at IS NOT NULL),
spans AS (
    SELECT id, pair_pos, priority, sla_expected_hours, 1 AS sign, created_at AS span_start,
        resolved_at AS span_end
    FROM resolved
    UNION ALL
    SELECT id, pair_pos, resolved.priority, sla_expected_hours, -1,
        greatest(created_at, valid_from), least(resolved_at, valid_to)
    FROM resolved JOIN {{issue_history}} AS history USING (id)
    WHERE history.status = 'Waiting' AND created_at IS NOT NULL
)
SELECT id, pair_pos, priority, max(span_hours) FILTER (sign = 1) AS resolution_hours,
    round_even(sum(sign * business_micros) / 36000000, 0) / 100 AS net_hours,
    coalesce(resolution_hours <= sla_expected_hours, false) AS sla_met,
    coalesce(net_hours <= sla_expected_hours, false) AS net_sla_met
FROM {{standard_time}}
GROUP BY id, pair_pos, priority, sla_expected_hours
