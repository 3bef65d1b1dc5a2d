-- DuckDB reference query: append_rejects_once. Tables are registered as views under their names.
WITH s_src AS (
  SELECT record_id, load_timestamp, source_endpoint, ingest_seq, CASE WHEN json_valid(raw_json) THEN raw_json END AS j
  FROM (SELECT record_id, load_timestamp, source_endpoint, raw_json, ingest_seq FROM raw_ga_sessions) AS raw
),
s_flat AS (
  SELECT
    (CASE WHEN json_type(j, '$.fullVisitorId') = 'VARCHAR' THEN json_extract_string(j, '$.fullVisitorId') WHEN json_type(j, '$.fullVisitorId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.fullVisitorId') AS VARCHAR) END) AS "fullVisitorId",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN json_extract_string(j, '$.date') WHEN json_type(j, '$.date') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.date') AS VARCHAR) END), '[0-9]{8}') THEN CAST(TRY_STRPTIME((CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN json_extract_string(j, '$.date') WHEN json_type(j, '$.date') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.date') AS VARCHAR) END), '%Y%m%d') AS DATE) END AS "date",
    (CASE WHEN json_type(j, '$.channelGrouping') = 'VARCHAR' THEN json_extract_string(j, '$.channelGrouping') WHEN json_type(j, '$.channelGrouping') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.channelGrouping') AS VARCHAR) END) AS "channelGrouping",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.visitId') = 'VARCHAR' THEN json_extract_string(j, '$.visitId') WHEN json_type(j, '$.visitId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.visitId') AS VARCHAR) END), '-?[0-9]+') THEN TRY_CAST((CASE WHEN json_type(j, '$.visitId') = 'VARCHAR' THEN json_extract_string(j, '$.visitId') WHEN json_type(j, '$.visitId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.visitId') AS VARCHAR) END) AS BIGINT) END AS "visitId",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.visitNumber') = 'VARCHAR' THEN json_extract_string(j, '$.visitNumber') WHEN json_type(j, '$.visitNumber') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.visitNumber') AS VARCHAR) END), '-?[0-9]+') THEN TRY_CAST((CASE WHEN json_type(j, '$.visitNumber') = 'VARCHAR' THEN json_extract_string(j, '$.visitNumber') WHEN json_type(j, '$.visitNumber') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.visitNumber') AS VARCHAR) END) AS BIGINT) END AS "visitNumber",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.visitStartTime') = 'VARCHAR' THEN json_extract_string(j, '$.visitStartTime') WHEN json_type(j, '$.visitStartTime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.visitStartTime') AS VARCHAR) END), '-?[0-9]+') THEN TRY_CAST((CASE WHEN json_type(j, '$.visitStartTime') = 'VARCHAR' THEN json_extract_string(j, '$.visitStartTime') WHEN json_type(j, '$.visitStartTime') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.visitStartTime') AS VARCHAR) END) AS BIGINT) END AS "visitStartTime",
    NULLIF((CASE WHEN json_type(j, '$.geoNetwork.continent') = 'VARCHAR' THEN json_extract_string(j, '$.geoNetwork.continent') WHEN json_type(j, '$.geoNetwork.continent') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.geoNetwork.continent') AS VARCHAR) END), 'not available in demo dataset') AS "continent",
    NULLIF((CASE WHEN json_type(j, '$.geoNetwork.country') = 'VARCHAR' THEN json_extract_string(j, '$.geoNetwork.country') WHEN json_type(j, '$.geoNetwork.country') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.geoNetwork.country') AS VARCHAR) END), 'not available in demo dataset') AS "country",
    NULLIF((CASE WHEN json_type(j, '$.geoNetwork.region') = 'VARCHAR' THEN json_extract_string(j, '$.geoNetwork.region') WHEN json_type(j, '$.geoNetwork.region') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.geoNetwork.region') AS VARCHAR) END), 'not available in demo dataset') AS "region",
    NULLIF((CASE WHEN json_type(j, '$.geoNetwork.city') = 'VARCHAR' THEN json_extract_string(j, '$.geoNetwork.city') WHEN json_type(j, '$.geoNetwork.city') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.geoNetwork.city') AS VARCHAR) END), 'not available in demo dataset') AS "city",
    (CASE WHEN json_type(j, '$.device.browser') = 'VARCHAR' THEN json_extract_string(j, '$.device.browser') WHEN json_type(j, '$.device.browser') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.device.browser') AS VARCHAR) END) AS "browser",
    (CASE WHEN json_type(j, '$.device.operatingSystem') = 'VARCHAR' THEN json_extract_string(j, '$.device.operatingSystem') WHEN json_type(j, '$.device.operatingSystem') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.device.operatingSystem') AS VARCHAR) END) AS "operatingSystem",
    CASE lower((CASE WHEN json_type(j, '$.device.isMobile') = 'VARCHAR' THEN json_extract_string(j, '$.device.isMobile') WHEN json_type(j, '$.device.isMobile') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.device.isMobile') AS VARCHAR) END)) WHEN 'true' THEN true WHEN 'false' THEN false END AS "isMobile",
    (CASE WHEN json_type(j, '$.trafficSource.medium') = 'VARCHAR' THEN json_extract_string(j, '$.trafficSource.medium') WHEN json_type(j, '$.trafficSource.medium') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.trafficSource.medium') AS VARCHAR) END) AS "medium",
    (CASE WHEN json_type(j, '$.trafficSource.source') = 'VARCHAR' THEN json_extract_string(j, '$.trafficSource.source') WHEN json_type(j, '$.trafficSource.source') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.trafficSource.source') AS VARCHAR) END) AS "source",
    (CASE WHEN json_type(j, '$.trafficSource.referralPath') = 'VARCHAR' THEN json_extract_string(j, '$.trafficSource.referralPath') WHEN json_type(j, '$.trafficSource.referralPath') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.trafficSource.referralPath') AS VARCHAR) END) AS "referralPath",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.totals.pageviews') = 'VARCHAR' THEN json_extract_string(j, '$.totals.pageviews') WHEN json_type(j, '$.totals.pageviews') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.totals.pageviews') AS VARCHAR) END), '-?[0-9]+') THEN TRY_CAST((CASE WHEN json_type(j, '$.totals.pageviews') = 'VARCHAR' THEN json_extract_string(j, '$.totals.pageviews') WHEN json_type(j, '$.totals.pageviews') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.totals.pageviews') AS VARCHAR) END) AS BIGINT) END AS "pageviews",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.totals.hits') = 'VARCHAR' THEN json_extract_string(j, '$.totals.hits') WHEN json_type(j, '$.totals.hits') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.totals.hits') AS VARCHAR) END), '-?[0-9]+') THEN TRY_CAST((CASE WHEN json_type(j, '$.totals.hits') = 'VARCHAR' THEN json_extract_string(j, '$.totals.hits') WHEN json_type(j, '$.totals.hits') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.totals.hits') AS VARCHAR) END) AS BIGINT) END AS "hits",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.totals.bounces') = 'VARCHAR' THEN json_extract_string(j, '$.totals.bounces') WHEN json_type(j, '$.totals.bounces') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.totals.bounces') AS VARCHAR) END), '-?[0-9]+') THEN TRY_CAST((CASE WHEN json_type(j, '$.totals.bounces') = 'VARCHAR' THEN json_extract_string(j, '$.totals.bounces') WHEN json_type(j, '$.totals.bounces') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.totals.bounces') AS VARCHAR) END) AS BIGINT) END AS "bounces",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.totals.newVisits') = 'VARCHAR' THEN json_extract_string(j, '$.totals.newVisits') WHEN json_type(j, '$.totals.newVisits') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.totals.newVisits') AS VARCHAR) END), '-?[0-9]+') THEN TRY_CAST((CASE WHEN json_type(j, '$.totals.newVisits') = 'VARCHAR' THEN json_extract_string(j, '$.totals.newVisits') WHEN json_type(j, '$.totals.newVisits') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.totals.newVisits') AS VARCHAR) END) AS BIGINT) END AS "newVisits",
    record_id, load_timestamp, source_endpoint, ingest_seq, j
  FROM s_src
),
s_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY fullVisitorId, "date", visitId ORDER BY load_timestamp DESC, ingest_seq DESC, record_id DESC) AS rn,
    count(*) OVER (PARTITION BY fullVisitorId, "date", visitId) AS copies
  FROM s_flat WHERE fullVisitorId IS NOT NULL AND "date" IS NOT NULL AND visitId IS NOT NULL
),
s_stage AS (
  SELECT "fullVisitorId", "date", "channelGrouping", "visitId", "visitNumber", "visitStartTime", "continent", "country", "region", "city", "browser", "operatingSystem", "isMobile", "medium", "source", "referralPath", "pageviews", "hits", "bounces", "newVisits", record_id, load_timestamp, source_endpoint FROM s_ranked WHERE rn = 1
),
s_reject AS (
  SELECT "fullVisitorId", "date", "channelGrouping", "visitId", "visitNumber", "visitStartTime", "continent", "country", "region", "city", "browser", "operatingSystem", "isMobile", "medium", "source", "referralPath", "pageviews", "hits", "bounces", "newVisits", record_id, load_timestamp, source_endpoint, 'Missing PK field' AS reject_reason FROM s_flat WHERE NOT (fullVisitorId IS NOT NULL AND "date" IS NOT NULL AND visitId IS NOT NULL)
  UNION ALL
  SELECT "fullVisitorId", "date", "channelGrouping", "visitId", "visitNumber", "visitStartTime", "continent", "country", "region", "city", "browser", "operatingSystem", "isMobile", "medium", "source", "referralPath", "pageviews", "hits", "bounces", "newVisits", record_id, load_timestamp, source_endpoint, 'Duplicate PK' AS reject_reason FROM s_ranked WHERE rn > 1
)
SELECT "fullVisitorId", "date", "channelGrouping", "visitId", "visitNumber", "visitStartTime", "continent", "country", "region", "city", "browser", "operatingSystem", "isMobile", "medium", "source", "referralPath", "pageviews", "hits", "bounces", "newVisits", record_id, load_timestamp, source_endpoint, reject_reason FROM reject_ga_sessions
UNION ALL
SELECT * FROM s_reject WHERE record_id NOT IN (SELECT record_id FROM reject_ga_sessions)
