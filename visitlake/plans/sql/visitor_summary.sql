-- DuckDB reference query: visitor_summary. Tables are registered as views under their names.
SELECT fullVisitorId, count(*) AS sessions, count(DISTINCT "date") AS active_days, min("date") AS first_date, max("date") AS last_date,
  CAST(coalesce(sum(pageviews), 0) AS BIGINT) AS pageviews, max(visitNumber) AS max_visit_number
FROM mart_ga_sessions GROUP BY fullVisitorId
