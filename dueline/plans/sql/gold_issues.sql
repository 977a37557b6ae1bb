SELECT * FROM {{silver_issues}} WHERE status <> 'Open'
