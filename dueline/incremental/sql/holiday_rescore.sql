WITH calendar AS MATERIALIZED {{refreshed_holidays}},
before AS {{silver_rows}},
after AS (
    WITH holidays AS (SELECT * FROM calendar)
    SELECT * FROM {{silver_rows}}
)
SELECT record_no, assignee_pos, pair_pos, before.id,
    before.resolution_hours AS old_hours, after.resolution_hours AS new_hours,
    before.sla_met AS old_sla_met, after.sla_met AS new_sla_met
FROM before JOIN after USING (record_no, assignee_pos, pair_pos)
WHERE old_hours <> new_hours
