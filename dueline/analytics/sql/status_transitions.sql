SELECT earlier.status AS from_status, later.status AS to_status, count(*) AS move_count,
    count(DISTINCT later.id) AS issue_count,
    count(*) FILTER (earlier.lead_assignee_id IS DISTINCT FROM later.lead_assignee_id)
        AS handover_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY earlier.status) AS share_pct
FROM {{issue_history}} AS earlier
JOIN {{issue_history}} AS later
    ON later.id = earlier.id AND later.version_no = earlier.version_no + 1
WHERE NOT earlier.is_deleted AND NOT later.is_deleted
    AND earlier.status IS DISTINCT FROM later.status
GROUP BY earlier.status, later.status
