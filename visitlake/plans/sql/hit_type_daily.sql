-- DuckDB reference query: hit_type_daily. Tables are registered as views under their names.
WITH dh AS (SELECT DISTINCT fullVisitorId, visitId, hitNumber, "time", "type", isInteraction, pagePath, pageTitle, hostname FROM mart_ga_hits), owner AS (SELECT fullVisitorId, visitId, arg_min(channelGrouping, "date") AS channelGrouping, arg_min(bounces, "date") AS bounces, min("date") AS "date"
  FROM mart_ga_sessions GROUP BY fullVisitorId, visitId)
SELECT o."date", h."type", count(*) AS hits, count(*) FILTER (WHERE h.isInteraction) AS interactive
FROM dh h JOIN owner o ON o.fullVisitorId = h.fullVisitorId AND o.visitId = h.visitId GROUP BY o."date", h."type"
