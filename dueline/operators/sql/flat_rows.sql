-- A row per timestamp pair and assignee of the relation "records".
SELECT *,
    assignee[assignee_pos].id AS assignee_id,
    assignee[assignee_pos].name AS assignee_name,
    assignee[assignee_pos].email AS assignee_email
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(assignee), 1)))::INTEGER AS assignee_pos
    FROM {{pair_rows}}
)
