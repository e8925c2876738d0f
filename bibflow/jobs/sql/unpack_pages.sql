-- One row per results element of every distinct page whose body is JSON with an array of results.
WITH p AS (SELECT DISTINCT * FROM work_pages),
r AS (
  SELECT request_id, date_basis, slice_date, page_no, body,
         CASE WHEN json_type(body, '$.meta.count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.meta.count') AS BIGINT) END AS expected
  FROM p WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' ELSE false END),
e AS (
  SELECT request_id, date_basis, slice_date, page_no, CAST(i AS INTEGER) AS position, expected,
         json_extract(body, '$.results[' || i || ']') AS w
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM r))
SELECT request_id, date_basis, slice_date, page_no, position, expected, CAST(w AS VARCHAR) AS work,
       CASE WHEN json_type(w) = 'OBJECT' AND json_type(w, '$.id') = 'VARCHAR' THEN json_extract_string(w, '$.id') END AS work_id
FROM e
