WITH records AS (SELECT * FROM {{delivered_records}} WHERE id IS NOT NULL),
contents AS (
    SELECT file_id, id,
        list_sort(list(json_array(
            issue_type, status, priority, assignee_id, assignee_name, assignee_email, created_at,
            resolved_at
        )::VARCHAR)) AS content
    FROM {{flat_rows}}
    GROUP BY ALL
), chain AS (
    SELECT file_id, file_name,
        lag(file_id) OVER (PARTITION BY file_name ORDER BY exported_at, file_id) AS previous_file_id
    FROM {{parsed_deliveries}}
    WHERE len(bad_lines) = 0
    QUALIFY previous_file_id IS NOT NULL
), later AS (
    SELECT chain.*, id, content FROM chain JOIN contents USING (file_id)
), earlier AS (
    SELECT chain.*, id, content FROM chain JOIN contents ON contents.file_id = previous_file_id
)
SELECT file_id, id, file_name, previous_file_id,
    CASE
        WHEN earlier.content IS NULL THEN 'added'
        WHEN later.content IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type
FROM later FULL JOIN earlier USING (file_id, file_name, previous_file_id, id)
WHERE later.content IS DISTINCT FROM earlier.content
