-- DuckDB reference query: reject_reason_summary. Tables are registered as views under their names.
SELECT reject_reason, count(*) AS "rows", count(DISTINCT record_id) AS records,
  count(*) - count(DISTINCT ("fullVisitorId", "date", "channelGrouping", "visitId", "visitNumber", "visitStartTime", "continent", "country", "region", "city", "browser", "operatingSystem", "isMobile", "medium", "source", "referralPath", "pageviews", "hits", "bounces", "newVisits", record_id, load_timestamp, source_endpoint)) AS repeated_rows, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM reject_ga_sessions GROUP BY reject_reason
