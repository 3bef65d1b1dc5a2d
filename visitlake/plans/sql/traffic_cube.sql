SELECT
  concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(channelGrouping) = 0 THEN 'channelGrouping' END,
    CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(isMobile) = 0 THEN 'isMobile' END) AS level,
  month, channelGrouping, country, isMobile,
  count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors, coalesce(sum(pageviews), 0) AS pageviews,
  count(*) FILTER (WHERE bounces > 0) / count(*) AS bounce_rate
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM mart_ga_sessions)
GROUP BY CUBE (month, channelGrouping, country, isMobile)
