-- DuckDB reference query: session_trend. Tables are registered as views under their names.
WITH d AS (SELECT "date", count(*) AS sessions FROM mart_ga_sessions GROUP BY "date")
SELECT d."date", d.sessions, d.sessions - coalesce(p.sessions, 0) AS change,
  sum(d.sessions) OVER (ORDER BY d."date" RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM d LEFT JOIN d p ON p."date" = d."date" - 1
