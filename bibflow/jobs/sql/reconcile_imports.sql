-- Per registered batch: completed when it has results and all are completed; counts by result kind.
SELECT b.batch_id, b.import_id,
       coalesce(count(r.batch_id) > 0 AND count(r.batch_id) = count(*) FILTER (WHERE r.batch_status = 'completed'), false) AS completed,
       count(*) FILTER (WHERE r.result_status = 'created') AS n_created,
       count(*) FILTER (WHERE r.result_status = 'updated') AS n_updated,
       count(*) FILTER (WHERE r.result_status = 'failed') AS n_failed,
       count(*) FILTER (WHERE r.result_status = 'skipped') AS n_skipped
FROM import_batches b LEFT JOIN import_results r ON r.batch_id = b.batch_id
GROUP BY b.batch_id, b.import_id
