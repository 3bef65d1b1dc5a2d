WITH first AS (
  SELECT * FROM mart_ga_sessions QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY date) = 1)
SELECT h.*, s.date, s.channelGrouping, s.medium, s.source, s.country, s.city, s.browser, s.operatingSystem, s.isMobile
FROM mart_ga_hits h LEFT JOIN first s USING (fullVisitorId, visitId)
