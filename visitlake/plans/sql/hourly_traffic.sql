-- DuckDB reference query: hourly_traffic. Tables are registered as views under their names.
SELECT CAST(((floor(visitStartTime / 3600) % 24) + 24) % 24 AS INTEGER) AS "hour", count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors, count(*) / sum(count(*)) OVER () AS share
FROM mart_ga_sessions GROUP BY 1
