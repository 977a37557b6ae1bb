-- Each id's last update, which may be a deletion.
SELECT * FROM issue_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1
