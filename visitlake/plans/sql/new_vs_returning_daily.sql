-- DuckDB reference query: new_vs_returning_daily. Tables are registered as views under their names.
SELECT "date", count(*) AS sessions, count(*) FILTER (WHERE newVisits = 1) AS new_sessions,
  count(*) - count(*) FILTER (WHERE newVisits = 1) AS returning_sessions, count(*) FILTER (WHERE newVisits = 1) / count(*) AS new_share
FROM mart_ga_sessions GROUP BY "date"
