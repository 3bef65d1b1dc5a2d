-- DuckDB reference query: feed_chain_failures. Tables are registered as views under their names.
WITH p AS (
  SELECT request_id, run_id, endpoint, params, page, status, CASE WHEN json_valid(body) THEN body END AS b,
         row_number() OVER (PARTITION BY request_id ORDER BY page) AS rn, count(*) OVER (PARTITION BY request_id) AS n
  FROM feed_pages
),
c AS (
  SELECT *,
    CASE WHEN page <> rn THEN 'missing' WHEN status <> 200 THEN 'status' WHEN b IS NULL THEN 'unparsable'
         WHEN NOT coalesce(json_type(b, '$.pagination.has_next') = 'BOOLEAN' AND CAST(json_extract(b, '$.pagination.has_next') AS VARCHAR) = 'true', false) THEN 'last' END AS kind,
    CASE WHEN page <> rn THEN rn ELSE page END AS pos,
    CASE WHEN json_type(b, '$.records') = 'ARRAY' THEN json_array_length(b, '$.records') ELSE 0 END AS nrec
  FROM p
),
s AS (
  SELECT request_id, any_value(run_id) AS run_id, any_value(endpoint) AS endpoint, any_value(params) AS params,
    coalesce(min(pos) FILTER (WHERE kind IS NOT NULL), max(n) + 1) AS stop_at,
    coalesce(arg_min(kind, pos) FILTER (WHERE kind IS NOT NULL), 'missing') AS stop_kind,
    arg_min(status, pos) FILTER (WHERE kind IS NOT NULL) AS stop_status
  FROM c GROUP BY request_id
)
SELECT s.request_id, s.run_id, s.endpoint, s.params, CAST(s.stop_at AS BIGINT) AS pages_read,
  CAST(CASE WHEN s.stop_kind IN ('missing', 'status', 'unparsable') THEN 0
       ELSE (SELECT coalesce(sum(c.nrec), 0) FROM c WHERE c.request_id = s.request_id AND c.page <= s.stop_at) END AS BIGINT) AS records,
  CAST((SELECT count(*) FROM c WHERE c.request_id = s.request_id AND c.page > s.stop_at) AS BIGINT) AS ignored_pages,
  CASE WHEN s.stop_kind IN ('missing', 'status', 'unparsable') THEN 'failed' ELSE 'ok' END AS outcome,
  CAST(CASE WHEN s.stop_kind = 'status' THEN s.stop_status END AS BIGINT) AS bad_status
FROM s
