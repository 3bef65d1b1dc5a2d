-- DuckDB reference query: device_breakdown. Tables are registered as views under their names.
SELECT browser, operatingSystem, isMobile, count(*) AS sessions, CAST(coalesce(sum(pageviews), 0) AS BIGINT) AS pageviews,
  count(*) FILTER (WHERE bounces > 0) AS bounced, count(*) FILTER (WHERE bounces > 0) / count(*) AS bounce_rate
FROM mart_ga_sessions GROUP BY browser, operatingSystem, isMobile
