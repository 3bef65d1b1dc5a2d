-- DuckDB reference query: mart_orphan_hits. Tables are registered as views under their names.
SELECT fullVisitorId, visitId, hitNumber, "time", "type", isInteraction, pagePath, pageTitle, hostname, record_id, load_timestamp, source_endpoint FROM mart_ga_hits h
WHERE NOT EXISTS (SELECT 1 FROM mart_ga_sessions s WHERE s.fullVisitorId = h.fullVisitorId AND s.visitId = h.visitId)
