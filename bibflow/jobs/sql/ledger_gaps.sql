-- Uncovered days between valid marker windows, per container and source.
WITH m AS (
  SELECT f.container, regexp_extract(f.path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$', 1) AS source,
         regexp_extract(f.path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$', 2) AS rest,
         regexp_extract(f.path, '_from_(.*)_to_', 1) AS start_text
  FROM stored_files f WHERE regexp_full_match(f.path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$')),
t AS (
  SELECT container, source, start_text,
         CASE WHEN contains(rest, '_to_') THEN regexp_extract(rest, '.*_to_(.*)$', 1) ELSE rest END AS stop_text
  FROM m WHERE source IN (SELECT source_name FROM import_profiles)),
w AS (
  SELECT container, source, try_strptime(start_text, '%Y-%m-%d')::DATE AS start_date,
         try_strptime(stop_text, '%Y-%m-%d')::DATE AS stop_date
  FROM t WHERE regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(stop_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
v AS (SELECT * FROM w WHERE start_date IS NOT NULL AND stop_date IS NOT NULL AND start_date <= stop_date),
r AS (
  SELECT *, max(stop_date) OVER (PARTITION BY container, source ORDER BY start_date, stop_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM v)
SELECT container, source, CAST(reach + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(start_date - INTERVAL 1 DAY AS DATE) AS gap_stop,
       CAST(date_diff('day', CAST(reach + INTERVAL 1 DAY AS DATE), start_date) AS INTEGER) AS days
FROM r WHERE reach IS NOT NULL AND start_date > CAST(reach + INTERVAL 1 DAY AS DATE)
