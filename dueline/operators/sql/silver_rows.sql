-- Scored rows of the snapshot, with all columns of their records.
WITH records AS (SELECT * FROM issues)
SELECT * FROM {{scored_rows}}
