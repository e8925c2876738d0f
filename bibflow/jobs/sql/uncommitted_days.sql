-- Per source, days from its first covered day up to the day before "today" (the day after the newest
-- stored file) that no valid marker window covers.
WITH m AS (
  SELECT regexp_extract(path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$', 1) AS source,
         regexp_extract(path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$', 2) AS rest,
         regexp_extract(path, '_from_(.*)_to_', 1) AS start_text
  FROM stored_files WHERE regexp_full_match(path, '^ingestion_metadata/repository_(.+)_ingestion_batch_(.*)\.jsonl$')),
t AS (
  SELECT source, start_text, CASE WHEN contains(rest, '_to_') THEN regexp_extract(rest, '.*_to_(.*)$', 1) ELSE rest END AS stop_text
  FROM m WHERE source IN (SELECT source_name FROM import_profiles)),
w AS (
  SELECT source, try_strptime(start_text, '%Y-%m-%d')::DATE AS start_date, try_strptime(stop_text, '%Y-%m-%d')::DATE AS stop_date
  FROM t WHERE regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(stop_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
v AS (SELECT * FROM w WHERE start_date IS NOT NULL AND stop_date IS NOT NULL AND start_date <= stop_date),
today AS (SELECT CAST(CAST(max(modified_at) AS DATE) + INTERVAL 1 DAY AS DATE) AS d FROM stored_files),
days AS (
  SELECT s.source, CAST(g.day AS DATE) AS day
  FROM (SELECT source, min(start_date) AS first_day FROM v GROUP BY source) s, today,
       LATERAL generate_series(s.first_day, CAST(today.d - INTERVAL 1 DAY AS DATE), INTERVAL 1 DAY) AS g(day))
SELECT d.source, d.day FROM days d
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.source = d.source AND d.day BETWEEN v.start_date AND v.stop_date)
