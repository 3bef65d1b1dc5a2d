-- DuckDB reference query: visit_number_distribution. Tables are registered as views under their names.
SELECT visitNumber, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors FROM mart_ga_sessions GROUP BY visitNumber
