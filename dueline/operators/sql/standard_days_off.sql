-- The holidays of the standard calendar, as one list.
SELECT coalesce(list(holiday_date), []) FROM {{holiday_dates}} WHERE country_code = 'BR'
