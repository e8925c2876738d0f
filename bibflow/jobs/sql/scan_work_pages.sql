-- Pages reached from each slice's `*` page by following meta.next_cursor to the page carrying that cursor
-- (the lowest page number when several do), stopping at a null cursor, a body that is not JSON, a missing
-- page or a page already reached.
WITH RECURSIVE p AS (SELECT DISTINCT * FROM work_pages),
n AS (
  SELECT request_id, slice_date, page_no, cursor, json_valid(body) AS ok,
         CASE WHEN json_valid(body) AND json_type(body, '$.meta.next_cursor') = 'VARCHAR'
              THEN json_extract_string(body, '$.meta.next_cursor') END AS next_cursor,
         CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results
  FROM p),
link AS (
  SELECT a.request_id, a.slice_date, a.page_no AS x, min(b.page_no) AS y
  FROM n a JOIN n b ON b.request_id = a.request_id AND b.slice_date = a.slice_date AND b.cursor = a.next_cursor
  WHERE a.ok AND a.next_cursor IS NOT NULL GROUP BY 1, 2, 3),
walk(request_id, slice_date, page_no, chain_no, seen) AS (
  SELECT request_id, slice_date, min(page_no), 1, [min(page_no)] FROM n WHERE cursor = '*' GROUP BY 1, 2
  UNION ALL
  SELECT w.request_id, w.slice_date, l.y, w.chain_no + 1, list_append(w.seen, l.y)
  FROM walk w JOIN link l ON l.request_id = w.request_id AND l.slice_date = w.slice_date AND l.x = w.page_no
  WHERE NOT list_contains(w.seen, l.y)),
last AS (SELECT request_id, slice_date, arg_max(page_no, chain_no) AS last_page FROM walk GROUP BY 1, 2)
SELECT w.request_id, w.slice_date, w.page_no, w.chain_no, n.n_results, n.next_cursor,
       (ln.ok AND ln.next_cursor IS NULL) AS complete
FROM walk w JOIN n ON n.request_id = w.request_id AND n.slice_date = w.slice_date AND n.page_no = w.page_no
JOIN last ON last.request_id = w.request_id AND last.slice_date = w.slice_date
JOIN n ln ON ln.request_id = w.request_id AND ln.slice_date = w.slice_date AND ln.page_no = last.last_page
