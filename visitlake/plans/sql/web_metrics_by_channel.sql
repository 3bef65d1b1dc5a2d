-- DuckDB reference query: web_metrics_by_channel. Tables are registered as views under their names.
WITH dh AS (SELECT DISTINCT fullVisitorId, visitId, hitNumber, "time", "type", isInteraction, pagePath, pageTitle, hostname FROM mart_ga_hits),
owner AS (SELECT fullVisitorId, visitId, arg_min(channelGrouping, "date") AS channelGrouping, arg_min(bounces, "date") AS bounces, min("date") AS "date"
  FROM mart_ga_sessions GROUP BY fullVisitorId, visitId),
hc AS (SELECT o.channelGrouping, count(*) FILTER (WHERE h.isInteraction) AS interactions, count(*) AS hits_joined
       FROM dh h JOIN owner o ON o.fullVisitorId = h.fullVisitorId AND o.visitId = h.visitId GROUP BY o.channelGrouping),
sc AS (SELECT channelGrouping, count(*) AS sessions, CAST(coalesce(sum(pageviews), 0) AS BIGINT) AS pageviews,
       count(*) FILTER (WHERE bounces > 0) AS bounced FROM mart_ga_sessions GROUP BY channelGrouping)
SELECT sc.channelGrouping, sc.sessions, sc.pageviews, sc.bounced, sc.bounced / sc.sessions AS bounce_rate,
  coalesce(hc.interactions, 0) AS interactions, coalesce(hc.hits_joined, 0) AS hits_joined
FROM sc LEFT JOIN hc ON sc.channelGrouping IS NOT DISTINCT FROM hc.channelGrouping
