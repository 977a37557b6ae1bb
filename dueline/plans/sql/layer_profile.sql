WITH layers AS (
    SELECT 'silver' AS layer, count(*) AS row_count, count(COLUMNS(*)) FROM {{silver_issues}}
    UNION ALL
    SELECT 'gold', count(*), count(COLUMNS(*)) FROM {{gold_issues}}
), layout (column_pos, column_name, data_type) AS (
    VALUES (1, 'id', 'string'), (2, 'issue_type', 'string'), (3, 'status', 'string'),
        (4, 'priority', 'string'), (5, 'assignee_id', 'string'), (6, 'assignee_name', 'string'),
        (7, 'assignee_email', 'string'), (8, 'created_at', 'timestamp'),
        (9, 'resolved_at', 'timestamp'), (10, 'resolution_hours', 'double'),
        (11, 'resolution_days', 'double'), (12, 'sla_expected_hours', 'bigint'),
        (13, 'sla_met', 'boolean')
), counts AS (
    UNPIVOT layers ON COLUMNS(* EXCLUDE (layer, row_count))
    INTO NAME column_name VALUE non_null_count
)
SELECT layer, column_name, column_pos, data_type, row_count, non_null_count
FROM counts JOIN layout USING (column_name)
