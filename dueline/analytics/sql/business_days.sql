WITH grid AS (
    SELECT country_code,
        unnest(generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM (SELECT DISTINCT country_code FROM holidays)
), flagged AS (
    SELECT grid.*, isodow(calendar_date) < 6 AS is_weekday, holiday_date IS NOT NULL AS is_holiday,
        is_weekday AND NOT is_holiday AS is_business_day
    FROM grid
    LEFT JOIN {{holiday_dates}} AS listed
        ON listed.country_code = grid.country_code AND holiday_date = calendar_date
)
SELECT *,
    (count(*) FILTER (is_business_day) OVER (
        PARTITION BY country_code ORDER BY calendar_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))::INTEGER AS business_days_before
FROM flagged
