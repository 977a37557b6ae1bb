-- A row per timestamp pair of the relation "records", with both times parsed.
WITH pairs AS (
    SELECT *, unnest(generate_series(1, greatest(len(timestamps), 1)))::INTEGER AS pair_pos
    FROM records
), parsed AS (
    SELECT *, timestamps[pair_pos] AS pair,
        list_transform(
            [timestamps[pair_pos].created_at, timestamps[pair_pos].resolved_at],
            lambda t: CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d'
                        || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)?)?')
                    AND left(t, 4) BETWEEN '1678' AND '2261'
                THEN CASE
                    WHEN regexp_matches(t, ':.*[+-]')
                        THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ)))
                    ELSE try_cast(t AS TIMESTAMP)
                END
            END
        ) AS times
    FROM pairs
)
SELECT * EXCLUDE (times), times[1] AS created_at, times[2] AS resolved_at,
    (CASE priority WHEN 'High' THEN 24 WHEN 'Medium' THEN 72 WHEN 'Low' THEN 120 END)::BIGINT
        AS sla_expected_hours
FROM parsed
