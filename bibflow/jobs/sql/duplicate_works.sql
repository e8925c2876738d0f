-- Work ids (stripped, W + digits) with two or more rows: rows, distinct versions, first and latest seq.
WITH w AS (
  SELECT seq, updated_date,
    CASE WHEN regexp_matches(ids.catalog, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.catalog, '([^/]*)$', 1)
         WHEN regexp_matches(ids.catalog, '(?is)^https?://.') THEN '' ELSE ids.catalog END AS work_id,
    CASE WHEN regexp_full_match(updated_date,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?')
              AND try_strptime(substr(updated_date, 1, 10), '%Y-%m-%d') IS NOT NULL
         THEN CAST(regexp_replace(updated_date, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END AS updated_at
  FROM works)
SELECT work_id, count(*) AS n_rows,
       count(DISTINCT updated_date) + max(CASE WHEN updated_date IS NULL THEN 1 ELSE 0 END) AS n_versions,
       min(seq) AS first_seq,
       arg_max(seq, (updated_at IS NOT NULL, coalesce(updated_at, TIMESTAMP '1900-01-01'), seq)) AS latest_seq
FROM w WHERE regexp_full_match(work_id, 'W[0-9]+')
GROUP BY work_id HAVING count(*) >= 2
