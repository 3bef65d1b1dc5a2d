-- DuckDB reference query: daily_visits_revisions. Tables are registered as views under their names.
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
SELECT visit_date, count(*) AS loads, count(DISTINCT total_visits) AS "values", min(load_timestamp) AS first_load,
  max(load_timestamp) AS last_load, max(total_visits) FILTER (WHERE drn = 1) AS latest_total, count(DISTINCT total_visits) > 1 AS revised
FROM (SELECT *, row_number() OVER (PARTITION BY visit_date ORDER BY load_timestamp DESC, ingest_seq DESC, record_id DESC) AS drn FROM d_stage)
GROUP BY visit_date
