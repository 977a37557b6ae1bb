SELECT path, sum(uses)::BIGINT AS value_count, count(*) AS unique_count,
    first(text_value ORDER BY uses DESC, text_value) AS top_value, max(uses) AS top_count
FROM (
    SELECT path, text_value, count(*) AS uses
    FROM {{record_values}}
    WHERE value_type = 'string'
    GROUP BY ALL
)
GROUP BY path
