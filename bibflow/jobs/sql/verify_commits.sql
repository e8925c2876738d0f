-- Every valid marker with the outcome of the parts of its last registered run.
WITH m AS (
  SELECT container, path, regexp_extract(path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$', 1) AS source,
         regexp_extract(path, '_from_(.*)_to_', 1) AS a, regexp_extract(path, '.*_to_(.*)\.jsonl$', 1) AS b
  FROM stored_files WHERE regexp_full_match(path, 'ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl')),
w AS (
  SELECT container, path, source, a, b, try_strptime(a, '%Y-%m-%d')::DATE AS start, try_strptime(b, '%Y-%m-%d')::DATE AS stop
  FROM m WHERE source IN (SELECT source_name FROM import_profiles)
    AND regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
p AS (
  SELECT container, path, regexp_extract(path, '([^/]*)$', 1) AS name
  FROM (SELECT container, path FROM stored_files UNION SELECT container, path FROM import_batches)),
c AS (
  SELECT w.path AS marker, w.container, p.path, regexp_extract(p.name, '_refreshed_on_(.{10})_part_', 1) AS day,
         (SELECT i.batch_id FROM import_batches i WHERE i.container = p.container AND i.path = p.path
          ORDER BY i.registered_at DESC, i.batch_id DESC LIMIT 1) AS batch_id
  FROM w JOIN p ON p.container = w.container AND regexp_full_match(p.name,
    replace(w.source, '-', '_') || '_refresh_from_date_' || w.a || '_to_' || w.b || '_refreshed_on_[0-9]{4}-[0-9]{2}-[0-9]{2}_part_[0-9]+\.jsonl')),
k AS (
  SELECT * FROM c WHERE day = (SELECT max(d.day) FROM c d WHERE d.marker = c.marker AND d.container = c.container AND d.batch_id IS NOT NULL)),
s AS (
  SELECT w.container, w.path, w.source, w.start, w.stop,
         (SELECT count(*) FROM k WHERE k.marker = w.path AND k.container = w.container) AS n_parts,
         (SELECT count(*) FROM k WHERE k.marker = w.path AND k.container = w.container AND batch_id IS NULL) AS bare,
         (SELECT count(*) FROM k WHERE k.marker = w.path AND k.container = w.container AND batch_id IS NOT NULL
            AND batch_id NOT IN (SELECT batch_id FROM import_results WHERE batch_id IS NOT NULL)) AS silent,
         count(r.batch_id) FILTER (WHERE r.result_status = 'failed') AS n_failed,
         count(r.batch_id) FILTER (WHERE r.batch_status IN ('failed', 'cancelled')) AS stopped,
         count(r.batch_id) FILTER (WHERE r.batch_status IS DISTINCT FROM 'completed') AS unfinished
  FROM w LEFT JOIN k ON k.marker = w.path AND k.container = w.container LEFT JOIN import_results r ON r.batch_id = k.batch_id
  WHERE w.start <= w.stop GROUP BY ALL)
SELECT container, path, source, start, stop, n_parts, n_failed,
       CASE WHEN n_parts = 0 OR bare > 0 THEN 'unregistered' WHEN stopped > 0 THEN 'failed' WHEN silent + unfinished > 0 THEN 'pending'
            WHEN n_failed > 0 THEN 'partial' ELSE 'arrived' END AS verdict
FROM s
