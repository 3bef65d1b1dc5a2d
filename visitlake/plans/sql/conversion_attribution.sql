WITH sold AS (
  SELECT fullVisitorId, visitId, min(date) AS date FROM mart_ga_sessions
  SEMI JOIN (SELECT * FROM mart_ga_hits WHERE type = 'TRANSACTION') h USING (fullVisitorId, visitId) GROUP BY ALL),
visits AS (
  SELECT *, row_number() OVER (PARTITION BY fullVisitorId ORDER BY date, visitId) AS nr FROM mart_ga_sessions),
sales AS (SELECT v.* FROM visits v JOIN sold USING (fullVisitorId, visitId, date)),
paths AS (
  SELECT v.channelGrouping, v.nr = 1 AS first, v.nr = s.nr AS last, 1.0::DOUBLE / s.nr AS share
  FROM sales s JOIN visits v ON v.fullVisitorId = s.fullVisitorId AND v.nr <= s.nr)
SELECT channelGrouping, count(*) FILTER (first) AS first_touch, count(*) FILTER (last) AS last_touch, sum(share) AS shared
FROM paths GROUP BY channelGrouping
