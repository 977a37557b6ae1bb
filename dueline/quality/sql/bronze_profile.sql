SELECT path,
    string_agg(DISTINCT value_type, ',' ORDER BY value_type) FILTER (value_type <> 'null')
        AS value_types,
    count(*) AS present_count,
    count(*) FILTER (value_type <> 'null') AS non_null_count,
    (SELECT count(*) FROM {{bronze_ingest}}) AS record_count,
    count(*) OVER () AS column_count
FROM {{record_values}}
GROUP BY path
