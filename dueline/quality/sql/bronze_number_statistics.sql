SELECT path, count(number_value) AS value_count, avg(number_value) AS mean_value,
    stddev_samp(number_value) AS std_value, min(number_value) AS min_value,
    quantile_cont(number_value, 0.25) AS q25, quantile_cont(number_value, 0.5) AS q50,
    quantile_cont(number_value, 0.75) AS q75, max(number_value) AS max_value
FROM {{record_values}}
WHERE value_type <> 'null'
GROUP BY path
HAVING bool_and(value_type = 'number')
