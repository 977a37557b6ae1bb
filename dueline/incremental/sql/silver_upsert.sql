WITH records AS {{current_records}}
SELECT * FROM {{scored_table}}
