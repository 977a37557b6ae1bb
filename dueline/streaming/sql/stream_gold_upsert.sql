SELECT * FROM {{silver_upsert}} WHERE status <> 'Open'
