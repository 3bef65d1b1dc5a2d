WITH days AS (SELECT fullVisitorId, visitId, min(date) AS date FROM mart_ga_sessions GROUP BY ALL),
placed AS (
  SELECT 'mart_ga_sessions' AS table_name, date, fullVisitorId, visitId FROM mart_ga_sessions
  UNION ALL
  SELECT 'mart_ga_hits', d.date, h.fullVisitorId, h.visitId FROM mart_ga_hits h LEFT JOIN days d USING (fullVisitorId, visitId)),
counted AS (SELECT table_name, date, count(*) AS rows, count(DISTINCT (fullVisitorId, visitId)) AS sessions FROM placed GROUP BY ALL)
SELECT *, rows / avg(rows) OVER (PARTITION BY table_name) AS skew FROM counted
