-- Results of created-date slices whose own valid created date is before the slice's day.
WITH p AS (SELECT DISTINCT * FROM work_pages),
r AS (
  SELECT request_id, slice_date, page_no, body FROM p
  WHERE date_basis = 'created' AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' ELSE false END),
e AS (
  SELECT request_id, slice_date, page_no, CAST(i AS INTEGER) AS position, json_extract(body, '$.results[' || i || ']') AS w
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM r)),
c AS (
  SELECT *, CASE WHEN json_type(w) = 'OBJECT' AND json_type(w, '$.created_date') = 'VARCHAR'
                 THEN json_extract_string(w, '$.created_date') END AS created_text
  FROM e),
d AS (
  SELECT *, CASE WHEN regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00(\.0+)?)?')
                 THEN try_strptime(substr(created_text, 1, 10), '%Y-%m-%d')::DATE END AS created_on
  FROM c)
SELECT request_id, slice_date, page_no, position, created_on, CAST(date_diff('day', created_on, slice_date) AS INTEGER) AS days_late
FROM d WHERE created_on < slice_date
