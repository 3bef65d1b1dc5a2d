WITH days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM mart_ga_sessions),
counted AS (
  SELECT d.date,
    count(DISTINCT CASE WHEN s.date = d.date THEN s.fullVisitorId END) AS active_1d,
    count(DISTINCT CASE WHEN s.date > d.date - 7 THEN s.fullVisitorId END) AS active_7d,
    count(DISTINCT s.fullVisitorId) AS active_28d
  FROM days d LEFT JOIN mart_ga_sessions s ON s.date > d.date - 28 AND s.date <= d.date
  GROUP BY d.date)
SELECT *, CASE WHEN active_28d > 0 THEN active_1d / active_28d END AS stickiness FROM counted
