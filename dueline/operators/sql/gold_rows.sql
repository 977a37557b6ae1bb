-- Scored rows of the snapshot's issues that are not open.
SELECT * FROM {{silver_rows}} WHERE status <> 'Open'
