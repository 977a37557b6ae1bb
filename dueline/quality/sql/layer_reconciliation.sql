WITH records AS (SELECT * FROM issues)
SELECT project, count(DISTINCT record_no) AS record_count, count(*) AS unnested_rows,
    count(pair.resolved_at) AS resolved_text_rows, count(resolved_at) AS silver_rows,
    count(*) FILTER (in_gold) AS gold_rows, count(id) FILTER (in_gold) AS reported_issues,
    count(DISTINCT id) FILTER (in_gold) AS distinct_issues
FROM (SELECT *, resolved_at IS NOT NULL AND status <> 'Open' AS in_gold FROM {{flat_rows}})
GROUP BY project
