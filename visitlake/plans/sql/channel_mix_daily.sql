-- DuckDB reference query: channel_mix_daily. Tables are registered as views under their names.
SELECT "date", channelGrouping, count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY "date") AS share
FROM mart_ga_sessions GROUP BY "date", channelGrouping
