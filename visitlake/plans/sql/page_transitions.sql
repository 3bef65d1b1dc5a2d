-- DuckDB reference query: page_transitions. Tables are registered as views under their names.
WITH ph AS (SELECT * FROM (SELECT DISTINCT fullVisitorId, visitId, hitNumber, "time", "type", isInteraction, pagePath, pageTitle, hostname FROM mart_ga_hits) WHERE "type" = 'PAGE' AND hitNumber IS NOT NULL AND pagePath IS NOT NULL),
pr AS (SELECT fullVisitorId, visitId, pagePath AS from_path,
  lead(pagePath) OVER (PARTITION BY fullVisitorId, visitId ORDER BY "time" ASC NULLS LAST, hitNumber ASC, pagePath ASC) AS to_path FROM ph)
SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT (fullVisitorId, visitId)) AS sessions
FROM pr WHERE to_path IS NOT NULL GROUP BY from_path, to_path
