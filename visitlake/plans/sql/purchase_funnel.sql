WITH hits AS (SELECT * FROM mart_ga_hits WHERE time IS NOT NULL),
sessions AS (
  SELECT fullVisitorId, visitId, arg_min(struct_pack(c := channelGrouping), date).c AS channelGrouping
  FROM mart_ga_sessions SEMI JOIN hits USING (fullVisitorId, visitId) GROUP BY ALL),
one AS (SELECT fullVisitorId, visitId, min(time) AS t FROM hits WHERE type = 'PAGE' AND starts_with(pagePath, '/product') GROUP BY ALL),
two AS (SELECT fullVisitorId, visitId, min(time) AS t FROM hits JOIN one USING (fullVisitorId, visitId) WHERE type = 'PAGE' AND starts_with(pagePath, '/cart') AND time > t GROUP BY ALL),
three AS (SELECT fullVisitorId, visitId, min(time) AS t FROM hits JOIN two USING (fullVisitorId, visitId) WHERE type = 'PAGE' AND starts_with(pagePath, '/checkout') AND time > t GROUP BY ALL),
four AS (SELECT fullVisitorId, visitId, min(time) AS t FROM hits JOIN three USING (fullVisitorId, visitId) WHERE type = 'TRANSACTION' AND time > t GROUP BY ALL),
steps AS (
  SELECT channelGrouping, [count(*), count(one.t), count(two.t), count(three.t), count(four.t)] AS n
  FROM sessions LEFT JOIN one USING (fullVisitorId, visitId) LEFT JOIN two USING (fullVisitorId, visitId)
    LEFT JOIN three USING (fullVisitorId, visitId) LEFT JOIN four USING (fullVisitorId, visitId)
  GROUP BY channelGrouping)
SELECT channelGrouping, CAST(k AS INTEGER) AS step, ['session', '/product', '/cart', '/checkout', 'purchase'][k + 1] AS step_name,
  n[k + 1] AS sessions, CASE WHEN k > 0 THEN n[k + 1] / nullif(n[k], 0) END AS rate
FROM steps, range(5) AS r(k)
