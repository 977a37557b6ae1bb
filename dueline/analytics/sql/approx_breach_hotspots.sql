SELECT project, assignee_id, count(*) AS breach_estimate,
    (sum(count(*)) OVER ())::BIGINT AS total_breaches
FROM {{gold_rows}}
WHERE sla_expected_hours IS NOT NULL AND NOT sla_met
GROUP BY project, assignee_id
QUALIFY 500 * breach_estimate >= total_breaches
