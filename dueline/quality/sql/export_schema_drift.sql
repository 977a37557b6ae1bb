WITH files AS (
    SELECT exported_at FROM {{parsed_deliveries}} WHERE is_current AND len(items) > 0
), sightings AS (
    SELECT path, value_type, count(*) AS value_count, count(DISTINCT file_name) AS file_count,
        min(exported_at) AS first_seen, max(exported_at) AS last_seen
    FROM {{record_values}}
    WHERE value_type <> 'null'
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY path ORDER BY value_count DESC, value_type) = 1 AS is_main_type,
    (SELECT count(*) FROM files WHERE exported_at < first_seen) AS files_before,
    (SELECT count(*) FROM files WHERE exported_at > last_seen) AS files_after
FROM sightings
