-- Business time of the relation "spans" under the standard working day and calendar.
WITH scheduled_spans AS (
    SELECT *, 8 AS open_hour, 18 AS close_hour, {{standard_days_off}} AS days_off FROM spans
)
SELECT * FROM {{worked_time}}
