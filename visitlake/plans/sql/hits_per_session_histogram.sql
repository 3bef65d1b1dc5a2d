-- DuckDB reference query: hits_per_session_histogram. Tables are registered as views under their names.
SELECT hits, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share FROM mart_ga_sessions GROUP BY hits
