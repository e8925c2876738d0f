-- Registered batches whose file is gone from storage.
SELECT b.batch_id, b.import_id, b.container, b.path
FROM import_batches b
WHERE NOT EXISTS (SELECT 1 FROM stored_files f WHERE f.container = b.container AND f.path = b.path)
