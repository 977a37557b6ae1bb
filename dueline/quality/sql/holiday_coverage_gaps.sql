WITH years AS (
    SELECT calendar_year::INTEGER AS calendar_year, count(*) AS row_count,
        count(*) FILTER (NOT sla_met) AS failed_count
    FROM (
        SELECT sla_met,
            unnest(generate_series(year(created_at), year(resolved_at))) AS calendar_year
        FROM {{silver_rows}}
        WHERE created_at < resolved_at
    )
    GROUP BY ALL
), listed AS (
    SELECT year(holiday_date) AS calendar_year, count(*) AS dates
    FROM {{holiday_dates}}
    WHERE country_code = 'BR'
    GROUP BY ALL
)
SELECT years.*, coalesce(dates, 0) AS holiday_count, dates IS NULL AS is_gap
FROM years LEFT JOIN listed USING (calendar_year)
