-- DuckDB reference query: top_pages. Tables are registered as views under their names.
WITH dh AS (SELECT DISTINCT fullVisitorId, visitId, hitNumber, "time", "type", isInteraction, pagePath, pageTitle, hostname FROM mart_ga_hits),
pp AS (SELECT pagePath, count(*) AS pageviews, count(DISTINCT (fullVisitorId, visitId)) AS sessions
       FROM dh WHERE "type" = 'PAGE' AND pagePath IS NOT NULL GROUP BY pagePath)
SELECT CAST(row_number() OVER (ORDER BY pageviews DESC, pagePath ASC) AS INTEGER) AS "rank", pagePath, pageviews, sessions
FROM pp ORDER BY pageviews DESC, pagePath ASC LIMIT 10
