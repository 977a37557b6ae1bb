-- The pairs of the relation "records" with their deadlines, found by walking through the days.
WITH pairs AS MATERIALIZED {{pair_rows}},
days AS (
    SELECT *, date_trunc('day', created_at) + to_days(unnest(range(60))) AS day
    FROM (SELECT DISTINCT created_at, sla_expected_hours FROM pairs)
), worked AS (
    SELECT *,
        sum(greatest(
            epoch_us(day + INTERVAL 18 HOUR)
                - epoch_us(greatest(created_at, day + INTERVAL 8 HOUR)),
            0
        )) OVER (PARTITION BY created_at, sla_expected_hours ORDER BY day)
            - sla_expected_hours * 3600000000 AS surplus
    FROM days
    WHERE isodow(day) < 6 AND NOT list_contains({{standard_days_off}}, day::DATE)
), deadlines AS (
    SELECT created_at, sla_expected_hours,
        arg_min(day + INTERVAL 18 HOUR - to_microseconds(surplus::BIGINT), day) AS due_at
    FROM worked
    WHERE surplus >= 0
    GROUP BY ALL
)
SELECT * FROM pairs LEFT JOIN deadlines USING (created_at, sla_expected_hours)
