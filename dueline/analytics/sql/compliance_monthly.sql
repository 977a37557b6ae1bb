WITH months AS (
    SELECT project, priority, date_trunc('month', resolved_at)::DATE AS month_start,
        count(*) AS row_count, count(*) FILTER (sla_met) AS met, avg(hundredths) / 100 AS avg_hours
    FROM {{gold_rows}}
    WHERE priority IS NOT NULL
    GROUP BY ALL
)
SELECT this.project, this.priority, this.month_start, this.row_count,
    100 * this.met / this.row_count AS compliance_pct, this.avg_hours,
    max(100 * other.met / other.row_count)
        FILTER (other.month_start + INTERVAL 1 MONTH = this.month_start) AS previous_pct,
    100 * sum(other.met) FILTER (year(other.month_start) = year(this.month_start))
        / sum(other.row_count) FILTER (year(other.month_start) = year(this.month_start))
        AS year_to_date_pct
FROM months AS this
JOIN months AS other
    ON other.project IS NOT DISTINCT FROM this.project AND other.priority = this.priority
        AND other.month_start <= this.month_start
GROUP BY ALL
