-- Failed results per batch and failure detail, with the batch's import and file.
SELECT r.batch_id, b.import_id, b.path, r.failure_detail, count(*) AS n
FROM import_results r LEFT JOIN import_batches b ON b.batch_id = r.batch_id
WHERE r.result_status = 'failed'
GROUP BY r.batch_id, b.import_id, b.path, r.failure_detail
