WITH parsed AS (
    SELECT country_code,
        CASE WHEN regexp_full_match(holiday_date, '\d{4}-\d\d?-\d\d?') AND holiday_date >= '0001'
            THEN try_cast(holiday_date AS DATE)
        END AS holiday_date
    FROM holidays
)
SELECT DISTINCT country_code, holiday_date
FROM parsed
WHERE country_code NOT IN (SELECT country_code FROM parsed WHERE holiday_date IS NULL)
