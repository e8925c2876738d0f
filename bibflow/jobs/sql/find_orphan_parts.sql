-- Export parts that no import batch registered.
SELECT f.container, f.path, f.size_bytes, f.modified_at
FROM stored_files f
WHERE starts_with(f.path, 'exports/') AND ends_with(f.path, '.jsonl')
  AND NOT EXISTS (SELECT 1 FROM import_batches b WHERE b.container = f.container AND b.path = f.path)
