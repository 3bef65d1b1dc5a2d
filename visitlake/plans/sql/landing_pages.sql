-- DuckDB reference query: landing_pages. Tables are registered as views under their names.
WITH dh AS (SELECT DISTINCT fullVisitorId, visitId, hitNumber, "time", "type", isInteraction, pagePath, pageTitle, hostname FROM mart_ga_hits),
owner AS (SELECT fullVisitorId, visitId, arg_min(channelGrouping, "date") AS channelGrouping, arg_min(bounces, "date") AS bounces, min("date") AS "date"
  FROM mart_ga_sessions GROUP BY fullVisitorId, visitId),
ent AS (
  SELECT h.pagePath, o.bounces,
    row_number() OVER (PARTITION BY h.fullVisitorId, h.visitId ORDER BY h."time" ASC NULLS LAST, h.hitNumber ASC NULLS LAST, h.pagePath ASC NULLS LAST) AS ern
  FROM dh h JOIN owner o ON o.fullVisitorId = h.fullVisitorId AND o.visitId = h.visitId WHERE h."type" = 'PAGE'
)
SELECT pagePath, count(*) AS entrances, count(*) FILTER (WHERE bounces > 0) AS bounced,
  count(*) FILTER (WHERE bounces > 0) / count(*) AS bounce_rate
FROM ent WHERE ern = 1 AND pagePath IS NOT NULL GROUP BY pagePath
