-- DuckDB reference query: heavy_visitors. Tables are registered as views under their names.
SELECT fullVisitorId, "date", count(*) AS sessions, count(DISTINCT CAST(((floor(visitStartTime / 3600) % 24) + 24) % 24 AS INTEGER)) AS distinct_hours,
  count(*) FILTER (WHERE hits = 1) AS single_hit
FROM mart_ga_sessions GROUP BY fullVisitorId, "date" HAVING count(*) >= 20
