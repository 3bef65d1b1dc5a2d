-- DuckDB reference query: referral_sources. Tables are registered as views under their names.
SELECT source, referralPath, count(*) AS sessions, CAST(coalesce(sum(pageviews), 0) AS BIGINT) AS pageviews
FROM mart_ga_sessions WHERE medium = 'referral' GROUP BY source, referralPath
