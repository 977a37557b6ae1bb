WITH issues AS (SELECT * FROM {{latest_updates}} WHERE NOT is_deleted)
SELECT * FROM {{compliance_by_priority}}
