WITH hits AS (
  SELECT DISTINCT fullVisitorId, visitId, hitNumber, time, type, isInteraction, pagePath, pageTitle, hostname FROM mart_ga_hits WHERE type = 'PAGE'),
days AS (SELECT fullVisitorId, visitId, min(date) AS date FROM mart_ga_sessions GROUP BY ALL),
ordered AS (
  SELECT date, pagePath, count(*) OVER visit AS n,
    row_number() OVER (visit ORDER BY time NULLS LAST, hitNumber NULLS LAST, pagePath NULLS LAST) = 1 AS landing,
    row_number() OVER (visit ORDER BY time DESC NULLS LAST, hitNumber DESC NULLS LAST, pagePath DESC NULLS LAST) = 1 AS leaving
  FROM hits JOIN days USING (fullVisitorId, visitId)
  WINDOW visit AS (PARTITION BY fullVisitorId, visitId))
SELECT date, pagePath, count(*) FILTER (WHERE landing) AS landings, count(*) FILTER (WHERE leaving) AS exits, count(*) FILTER (WHERE n = 1) AS bounces
FROM ordered WHERE (landing OR leaving) AND pagePath IS NOT NULL GROUP BY date, pagePath
