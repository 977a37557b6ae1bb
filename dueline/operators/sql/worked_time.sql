-- Business time of the relation "scheduled_spans", added up one calendar day at a time.
-- A span has span_start, span_end, open_hour, close_hour and a list of days_off.
SELECT *,
    round_even(business_micros / 36000000, 0)::BIGINT AS hundredths,
    hundredths / 100 AS span_hours
FROM (
    SELECT * EXCLUDE (days_off),
        coalesce(list_sum(list_transform(
            generate_series(date_trunc('day', span_start), span_end, INTERVAL 1 DAY),
            lambda d: CASE WHEN isodow(d) < 6 AND NOT list_contains(days_off, d::DATE) THEN
                greatest(
                    epoch_us(least(span_end, d + to_hours(close_hour)))
                        - epoch_us(greatest(span_start, d + to_hours(open_hour))),
                    0
                )
            END
        )), 0)::BIGINT AS business_micros
    FROM scheduled_spans
)
