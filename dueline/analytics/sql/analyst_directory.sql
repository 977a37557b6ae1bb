WITH mentions AS (
    SELECT record_no, generate_subscripts(assignee, 1) AS place, unnest(assignee) AS person
    FROM issues
)
SELECT person.id AS assignee_id,
    last(person.name ORDER BY record_no, place) FILTER (person.name IS NOT NULL) AS assignee_name,
    last(person.email ORDER BY record_no, place) FILTER (person.email IS NOT NULL)
        AS assignee_email,
    count(DISTINCT person.name) AS name_count, count(DISTINCT person.email) AS email_count,
    count(DISTINCT record_no) AS record_count
FROM mentions
WHERE person.id IS NOT NULL
GROUP BY ALL
