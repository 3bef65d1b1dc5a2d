-- DuckDB reference query: dq_not_null. Tables are registered as views under their names.
WITH d_src AS (
  SELECT record_id, load_timestamp, source_endpoint, ingest_seq, CASE WHEN json_valid(raw_json) THEN raw_json END AS j
  FROM raw_daily_visits
),
d_flat AS (
  SELECT
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.visit_date') = 'VARCHAR' THEN json_extract_string(j, '$.visit_date') WHEN json_type(j, '$.visit_date') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.visit_date') AS VARCHAR) END), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(TRY_STRPTIME((CASE WHEN json_type(j, '$.visit_date') = 'VARCHAR' THEN json_extract_string(j, '$.visit_date') WHEN json_type(j, '$.visit_date') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.visit_date') AS VARCHAR) END), '%Y-%m-%d') AS DATE) END AS "visit_date",
    CASE WHEN regexp_full_match((CASE WHEN json_type(j, '$.total_visits') = 'VARCHAR' THEN json_extract_string(j, '$.total_visits') WHEN json_type(j, '$.total_visits') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.total_visits') AS VARCHAR) END), '-?[0-9]+') THEN TRY_CAST((CASE WHEN json_type(j, '$.total_visits') = 'VARCHAR' THEN json_extract_string(j, '$.total_visits') WHEN json_type(j, '$.total_visits') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.total_visits') AS VARCHAR) END) AS BIGINT) END AS "total_visits",
    record_id, load_timestamp, source_endpoint, ingest_seq
  FROM d_src
),
d_stage AS (
  SELECT visit_date, total_visits, record_id, load_timestamp, source_endpoint, ingest_seq FROM d_flat WHERE visit_date IS NOT NULL
)
SELECT 'mart_ga_sessions' AS table_name, c.column_name, c.violations, c.total FROM (
  SELECT unnest([
    {'column_name': 'fullVisitorId', 'violations': count(*) FILTER (WHERE fullVisitorId IS NULL), 'total': count(*)},
    {'column_name': 'date', 'violations': count(*) FILTER (WHERE "date" IS NULL), 'total': count(*)},
    {'column_name': 'visitId', 'violations': count(*) FILTER (WHERE visitId IS NULL), 'total': count(*)}]) AS c FROM mart_ga_sessions)
UNION ALL SELECT 'mart_ga_hits', c.column_name, c.violations, c.total FROM (
  SELECT unnest([
    {'column_name': 'fullVisitorId', 'violations': count(*) FILTER (WHERE fullVisitorId IS NULL), 'total': count(*)},
    {'column_name': 'visitId', 'violations': count(*) FILTER (WHERE visitId IS NULL), 'total': count(*)},
    {'column_name': 'hitNumber', 'violations': count(*) FILTER (WHERE hitNumber IS NULL), 'total': count(*)}]) AS c FROM mart_ga_hits)
UNION ALL SELECT 'mart_daily_visits', c.column_name, c.violations, c.total FROM (
  SELECT unnest([
    {'column_name': 'visit_date', 'violations': count(*) FILTER (WHERE visit_date IS NULL), 'total': count(*)},
    {'column_name': 'total_visits', 'violations': count(*) FILTER (WHERE total_visits IS NULL), 'total': count(*)}]) AS c FROM mart_daily_visits)
UNION ALL SELECT 'stg_daily_visits', c.column_name, c.violations, c.total FROM (
  SELECT unnest([
    {'column_name': 'visit_date', 'violations': count(*) FILTER (WHERE visit_date IS NULL), 'total': count(*)},
    {'column_name': 'total_visits', 'violations': count(*) FILTER (WHERE total_visits IS NULL), 'total': count(*)}]) AS c FROM d_stage)
