-- DuckDB reference query: daily_visits_vs_sessions. Tables are registered as views under their names.
WITH s AS (SELECT "date", count(*) AS sessions FROM mart_ga_sessions GROUP BY "date")
SELECT coalesce(v.visit_date, s."date") AS "date", v.total_visits, coalesce(s.sessions, 0) AS sessions,
  CASE WHEN v.total_visits <> 0 THEN coalesce(s.sessions, 0) / v.total_visits END AS ratio
FROM mart_daily_visits v FULL OUTER JOIN s ON v.visit_date = s."date"
