WITH records AS (SELECT * FROM issues),
days AS (
    SELECT record_no, pair_pos, created_at,
        date_trunc('day', created_at) + to_days(unnest(range(30))) AS day
    FROM {{pair_rows}}
    WHERE created_at IS NOT NULL
), waits AS (
    SELECT record_no, pair_pos, created_at,
        epoch_us(greatest(created_at, min(day) + INTERVAL 8 HOUR)) - epoch_us(created_at) AS wait
    FROM days
    WHERE isodow(day) < 6 AND NOT list_contains({{standard_days_off}}, day::DATE)
        AND created_at < day + INTERVAL 18 HOUR
    GROUP BY record_no, pair_pos, created_at
)
SELECT isodow(created_at)::INTEGER AS iso_weekday, hour(created_at)::INTEGER AS hour_of_day,
    count(*) AS arrival_count, count(*) FILTER (wait > 0) AS off_hours_count,
    avg(wait) / 3600000000 AS avg_wait_hours
FROM waits
GROUP BY ALL
