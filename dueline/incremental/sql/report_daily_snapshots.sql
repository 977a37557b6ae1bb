-- Every edition is rebuilt from scratch, from the versions that had arrived by its day.
WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS version_key
    FROM (SELECT * FROM issues UNION ALL BY NAME SELECT * FROM {{distinct_updates}})
    WHERE id IS NOT NULL
), winners AS (
    SELECT report_date, version_key
    FROM (SELECT DISTINCT received_at::DATE AS report_date FROM {{distinct_updates}})
    JOIN records ON coalesce(received_at::DATE, DATE '0001-01-01') <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, id
        ORDER BY updated_at DESC NULLS LAST, update_id DESC, record_no DESC
    ) = 1
)
SELECT report_date, issue_type, count(*) AS issues_quantity,
    round_even(sum(hundredths) / count(*), 0) / 100 AS avg_sla_hours
FROM winners JOIN {{scored_rows}} USING (version_key)
WHERE status <> 'Open' AND is_deleted IS NOT TRUE
GROUP BY ALL
