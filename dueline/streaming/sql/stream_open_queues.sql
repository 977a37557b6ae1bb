WITH records AS (
    SELECT *, list_distinct(list_transform(assignee, lambda person: person.id)) AS holders
    FROM {{current_records}}
), held AS (
    SELECT *, unnest(CASE WHEN len(holders) > 0 THEN holders ELSE [NULL] END) AS assignee_id
    FROM {{pair_deadlines}}
    WHERE created_at IS NOT NULL AND resolved_at IS NULL
)
SELECT assignee_id, count(DISTINCT id) AS open_count,
    count(DISTINCT id) FILTER (priority = 'High') AS high_count,
    min(created_at) AS oldest_created_at, min(due_at) AS first_due_at
FROM held
GROUP BY assignee_id
