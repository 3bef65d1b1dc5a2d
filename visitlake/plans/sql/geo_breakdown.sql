-- DuckDB reference query: geo_breakdown. Tables are registered as views under their names.
SELECT continent, country, city, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors
FROM mart_ga_sessions GROUP BY continent, country, city
