-- The resolved rows of the relation "records", measured and judged.
WITH spans AS (
    SELECT *, created_at AS span_start, resolved_at AS span_end
    FROM {{flat_rows}}
    WHERE resolved_at IS NOT NULL
)
SELECT * EXCLUDE (span_start, span_end, open_hour, close_hour, span_hours, business_micros),
    span_hours AS resolution_hours,
    round_even(span_hours / 8 * 100, 0) / 100 AS resolution_days,
    coalesce(span_hours <= sla_expected_hours, false) AS sla_met
FROM {{standard_time}}
