SELECT id, count(*) AS record_count,
    count(DISTINCT json_array(project, issue_type, status, priority, summary, assignee, timestamps))
        AS version_count,
    min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM issues
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
