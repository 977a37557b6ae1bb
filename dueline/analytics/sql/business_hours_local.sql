WITH records AS (SELECT * FROM issues),
settings AS (
    SELECT project, county, coalesce(country_code, 'BR') AS country,
        coalesce(time_zone, 'UTC') AS zone, coalesce(work_start_hour, 8) AS open_hour,
        coalesce(work_end_hour, 18) AS close_hour
    FROM (SELECT DISTINCT project FROM issues) LEFT JOIN work_calendars USING (project)
), calendars AS (
    SELECT *, (
        SELECT coalesce(list(try_cast(holiday_date AS DATE)), [])
        FROM holidays
        WHERE country_code = country
            AND country_code IN (SELECT country_code FROM {{holiday_dates}})
            AND (county IS NULL OR counties IS NULL OR list_contains(counties, county))
    ) AS days_off
    FROM settings
), scheduled_spans AS (
    SELECT record_no, pair_pos, sla_expected_hours, calendars.*,
        timezone(zone, timezone('UTC', created_at)) AS span_start,
        timezone(zone, timezone('UTC', resolved_at)) AS span_end
    FROM {{pair_rows}} AS pairs
    JOIN calendars ON calendars.project IS NOT DISTINCT FROM pairs.project
    WHERE resolved_at IS NOT NULL
)
SELECT record_no, pair_pos, project, span_hours AS resolution_hours,
    coalesce(span_hours <= sla_expected_hours, false) AS sla_met
FROM {{worked_time}}
