SELECT * REPLACE (
    CASE WHEN counties IS NOT NULL
        THEN coalesce(array_to_string(counties, ','), '') END AS counties,
    CASE WHEN holiday_types IS NOT NULL
        THEN coalesce(array_to_string(holiday_types, ','), '') END AS holiday_types
)
FROM {{refreshed_holidays}}
