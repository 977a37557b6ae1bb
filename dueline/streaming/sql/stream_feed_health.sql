WITH records AS (
    SELECT *, (epoch_us(received_at) - epoch_us(updated_at)) / 1000000 AS lag_seconds
    FROM {{distinct_updates}}
)
SELECT date_trunc('hour', updated_at) AS window_start,
    count(DISTINCT update_id) AS update_count,
    count(DISTINCT update_id) FILTER (lag_seconds > 3600) AS late_count,
    max(lag_seconds) AS max_lag_seconds,
    count(DISTINCT update_id) FILTER (id IS NULL) AS no_id_count,
    count(DISTINCT update_id) FILTER (
        (pair.created_at IS NOT NULL AND created_at IS NULL)
        OR (pair.resolved_at IS NOT NULL AND resolved_at IS NULL)
    ) AS bad_time_count
FROM {{pair_rows}}
GROUP BY ALL
