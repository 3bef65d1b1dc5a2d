WITH last AS (SELECT fullVisitorId, visitId, max(time) AS length FROM mart_ga_hits WHERE time >= 0 GROUP BY ALL),
timed AS (
  SELECT s.date, s.channelGrouping, l.length
  FROM (SELECT *, row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY date) AS nr FROM mart_ga_sessions) s
  LEFT JOIN last l ON s.nr = 1 AND s.fullVisitorId = l.fullVisitorId AND s.visitId = l.visitId)
SELECT date, channelGrouping, count(*) AS sessions, count(length) AS timed, avg(length) AS mean_ms,
  quantile_disc(length, 0.5) AS median_ms, quantile_disc(length, 0.9) AS p90_ms, max(length) AS max_ms
FROM timed GROUP BY date, channelGrouping
