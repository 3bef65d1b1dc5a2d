-- DuckDB reference query: visit_trend. Tables are registered as views under their names.
SELECT d.visit_date, d.total_visits, d.total_visits - p.total_visits AS change,
  avg(d.total_visits) OVER w AS avg_7d, CAST(count(d.total_visits) OVER w AS INTEGER) AS days_7d
FROM mart_daily_visits d LEFT JOIN mart_daily_visits p ON p.visit_date = d.visit_date - 1
WINDOW w AS (ORDER BY d.visit_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
