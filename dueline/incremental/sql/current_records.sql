-- Each id's last update or, without one, its last snapshot record; deleted issues are gone.
SELECT * FROM {{latest_updates}} WHERE NOT is_deleted
UNION ALL BY NAME
SELECT * FROM {{latest_records}} ANTI JOIN issue_updates USING (id)
