WITH RECURSIVE mentions AS (
    SELECT record_no, person.id AS assignee_id
    FROM (SELECT record_no, unnest(assignee) AS person FROM issues)
    WHERE person.id IS NOT NULL
), links AS (
    SELECT DISTINCT a.assignee_id AS source, b.assignee_id AS target
    FROM mentions AS a JOIN mentions AS b USING (record_no)
), reachable AS (
    SELECT source AS assignee_id, target FROM links
    UNION
    SELECT assignee_id, links.target FROM reachable JOIN links ON links.source = reachable.target
), members AS (
    SELECT assignee_id, min(target) AS team_id, count(*) AS team_size FROM reachable GROUP BY ALL
), totals AS (
    SELECT team_id, count(sla_met) AS team_rows, 100 * avg(sla_met::INTEGER) AS team_compliance_pct
    FROM members LEFT JOIN {{gold_rows}} USING (assignee_id)
    GROUP BY team_id
)
SELECT * FROM members JOIN totals USING (team_id)
