-- DuckDB reference query: null_hitnumber_repeats. Tables are registered as views under their names.
SELECT fullVisitorId, visitId, "time", "type", isInteraction, pagePath, pageTitle, hostname,
  count(*) AS copies, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM mart_ga_hits WHERE hitNumber IS NULL
GROUP BY fullVisitorId, visitId, "time", "type", isInteraction, pagePath, pageTitle, hostname HAVING count(*) >= 2
