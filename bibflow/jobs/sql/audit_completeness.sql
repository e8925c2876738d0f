-- Per request with pages: promised and retrieved works summed over slices, allowed shortfall, verdict.
WITH p AS (SELECT DISTINCT * FROM work_pages),
e AS (
  SELECT request_id, slice_date, page_no,
         CASE WHEN json_valid(body) THEN json_type(body, '$.meta') = 'OBJECT'
           AND json_type(body, '$.meta.count') IN ('UBIGINT', 'BIGINT')
           AND json_type(body, '$.results') = 'ARRAY' ELSE false END AS readable, body
  FROM p),
r AS (
  SELECT request_id, slice_date, page_no, readable,
         CASE WHEN readable THEN json_array_length(body, '$.results') END AS n,
         CASE WHEN readable THEN CAST(json_extract(body, '$.meta.count') AS BIGINT) END AS cnt
  FROM e),
s AS (
  SELECT request_id, slice_date, coalesce(sum(n), 0) AS retrieved, arg_max(cnt, page_no) FILTER (WHERE readable) AS expected
  FROM r GROUP BY request_id, slice_date),
q AS (
  SELECT request_id, CAST(coalesce(sum(expected), 0) AS BIGINT) AS expected, CAST(sum(retrieved) AS BIGINT) AS retrieved
  FROM s GROUP BY request_id)
SELECT q.request_id, q.expected, q.retrieved, CAST(floor(0.1 / 100.0 * q.expected) AS BIGINT) AS allowed,
       CASE WHEN x.work_limit > 0 AND q.retrieved >= x.work_limit THEN 'skipped'
            WHEN q.expected - q.retrieved > floor(0.1 / 100.0 * q.expected) THEN 'fail' ELSE 'pass' END AS verdict
FROM q LEFT JOIN refresh_requests x ON x.request_id = q.request_id
