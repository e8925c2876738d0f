-- Cumulative results of readable pages per slice after each distinct page, against the page's count.
WITH p AS (SELECT DISTINCT ON (request_id, slice_date, page_no) * FROM work_pages),
e AS (
  SELECT request_id, slice_date, page_no,
         CASE WHEN json_valid(body) THEN json_type(body, '$.meta') = 'OBJECT'
           AND json_type(body, '$.meta.count') IN ('UBIGINT', 'BIGINT')
           AND json_type(body, '$.results') = 'ARRAY' ELSE false END AS readable, body
  FROM p),
r AS (
  SELECT request_id, slice_date, page_no,
         CASE WHEN readable THEN json_array_length(body, '$.results') END AS n,
         CASE WHEN readable THEN CAST(json_extract(body, '$.meta.count') AS BIGINT) END AS total
  FROM e)
SELECT request_id, slice_date, page_no,
       coalesce(sum(n) OVER (PARTITION BY request_id, slice_date ORDER BY page_no), 0) AS retrieved, total,
       CASE WHEN total <> 0 THEN coalesce(sum(n) OVER (PARTITION BY request_id, slice_date ORDER BY page_no), 0) / total END AS fraction
FROM r
