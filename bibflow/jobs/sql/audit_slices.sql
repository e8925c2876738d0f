-- Per scan day slice: distinct pages, unreadable pages, results retrieved, count promised by the last readable page.
WITH p AS (
  SELECT DISTINCT ON (request_id, slice_date, page_no) * FROM work_pages),
e AS (
  SELECT request_id, date_basis, slice_date, page_no,
         CASE WHEN json_valid(body) THEN json_type(body, '$.meta') = 'OBJECT'
           AND json_type(body, '$.meta.count') IN ('UBIGINT', 'BIGINT')
           AND json_type(body, '$.results') = 'ARRAY' ELSE false END AS readable,
         body
  FROM p),
r AS (
  SELECT *, CASE WHEN readable THEN json_array_length(body, '$.results') END AS n,
            CASE WHEN readable THEN CAST(json_extract(body, '$.meta.count') AS BIGINT) END AS cnt
  FROM e)
SELECT request_id, min(date_basis) AS date_basis, slice_date, count(*) AS pages,
       count(*) FILTER (WHERE NOT readable) AS bad_pages, coalesce(sum(n), 0) AS retrieved,
       arg_max(cnt, page_no) FILTER (WHERE readable) AS expected,
       arg_max(cnt, page_no) FILTER (WHERE readable) - coalesce(sum(n), 0) AS shortfall
FROM r GROUP BY request_id, slice_date
