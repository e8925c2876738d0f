-- Distinct pages whose body is not JSON, or is JSON without an object meta holding an integer count
-- and an array of results.
WITH p AS (SELECT DISTINCT * FROM work_pages)
SELECT request_id, slice_date, page_no, fetched_at,
       CASE WHEN NOT json_valid(body) THEN 'unparsable' ELSE 'bad_envelope' END AS reason,
       CAST(length(body) AS INTEGER) AS body_length
FROM p
WHERE CASE WHEN json_valid(body)
           THEN NOT (json_type(body, '$.meta') = 'OBJECT' AND json_type(body, '$.meta.count') IN ('UBIGINT', 'BIGINT')
                     AND json_type(body, '$.results') = 'ARRAY')
           ELSE true END
