WITH records AS (SELECT * FROM issues)
SELECT * FROM {{scored_table}}
