WITH visits AS (SELECT fullVisitorId, visitId, min(date) AS day FROM mart_ga_sessions GROUP BY ALL),
present AS (
  SELECT 'mart_daily_visits' AS table_name, visit_date AS day FROM mart_daily_visits WHERE total_visits IS NOT NULL
  UNION SELECT 'mart_ga_sessions', date FROM mart_ga_sessions
  UNION SELECT 'mart_ga_hits', day FROM visits SEMI JOIN mart_ga_hits USING (fullVisitorId, visitId)),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM (SELECT visit_date AS day FROM mart_daily_visits UNION ALL SELECT date FROM mart_ga_sessions)),
calendar AS (
  SELECT table_name, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day
  FROM span, (VALUES ('mart_daily_visits'), ('mart_ga_sessions'), ('mart_ga_hits')) AS t(table_name)),
missing AS (
  SELECT table_name, day, day - row_number() OVER (PARTITION BY table_name ORDER BY day)::INTEGER AS run
  FROM calendar ANTI JOIN present USING (table_name, day))
SELECT table_name, min(day) AS start_date, max(day) AS end_date, count(*) AS days FROM missing GROUP BY table_name, run
