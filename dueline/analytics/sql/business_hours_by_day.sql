WITH records AS (SELECT * FROM issues),
days AS (
    SELECT record_no, pair_pos, created_at, resolved_at,
        unnest(generate_series(date_trunc('day', created_at), resolved_at, INTERVAL 1 DAY)) AS day
    FROM {{pair_rows}}
)
SELECT record_no, pair_pos, day::DATE AS work_date,
    (epoch_us(least(resolved_at, day + INTERVAL 18 HOUR))
        - epoch_us(greatest(created_at, day + INTERVAL 8 HOUR))) / 3600000000 AS business_hours
FROM days
WHERE business_hours > 0 AND isodow(day) < 6
    AND NOT list_contains({{standard_days_off}}, day::DATE)
