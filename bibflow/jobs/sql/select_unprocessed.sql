-- Each request's window: overrides, else the day after the source's last valid marker stop, else yesterday.
WITH markers AS (
  SELECT regexp_extract(path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$', 1) AS source,
         regexp_extract(path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$', 2) AS rest
  FROM stored_files WHERE regexp_full_match(path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$')),
stops AS (
  SELECT source, CASE WHEN contains(rest, '_to_') THEN regexp_extract(rest, '.*_to_(.*)$', 1) ELSE rest END AS t
  FROM markers WHERE source IN (SELECT source_name FROM import_profiles)),
last AS (
  SELECT source, max(try_strptime(t, '%Y-%m-%d')::DATE) AS last_stop FROM stops
  WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY source),
r AS (
  SELECT q.request_id, coalesce(q.source, 'catalog') AS source, coalesce(q.date_basis, 'created') AS date_basis,
         q.today, q.stop_date,
         coalesce(q.start_date, CAST(l.last_stop + INTERVAL 1 DAY AS DATE), CAST(q.today - INTERVAL 1 DAY AS DATE)) AS start
  FROM refresh_requests q LEFT JOIN last l ON l.source = coalesce(q.source, 'catalog'))
SELECT request_id, source, date_basis, start,
       coalesce(stop_date, CASE WHEN start = today THEN today ELSE CAST(today - INTERVAL 1 DAY AS DATE) END) AS stop,
       start <= coalesce(stop_date, CASE WHEN start = today THEN today ELSE CAST(today - INTERVAL 1 DAY AS DATE) END) AS runs
FROM r
