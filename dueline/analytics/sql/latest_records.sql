-- Each id's last record in the snapshot.
SELECT * FROM issues
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
