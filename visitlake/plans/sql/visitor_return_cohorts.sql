-- DuckDB reference query: visitor_return_cohorts. Tables are registered as views under their names.
WITH w AS (SELECT DISTINCT fullVisitorId, CAST(date_trunc('week', "date") AS DATE) AS week FROM mart_ga_sessions WHERE "date" IS NOT NULL),
f AS (SELECT fullVisitorId, min(week) AS cohort_week FROM w GROUP BY fullVisitorId),
a AS (SELECT w.fullVisitorId, f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset FROM w JOIN f USING (fullVisitorId)),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT a.cohort_week, a.week_offset, count(*) AS visitors, any_value(sz.cohort_size) AS cohort_size
FROM a JOIN sz USING (cohort_week) GROUP BY a.cohort_week, a.week_offset
