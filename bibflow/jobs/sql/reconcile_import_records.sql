-- Batch outcomes rolled up per import run.
WITH per_batch AS (
  SELECT b.batch_id, b.import_id, b.source_name,
         coalesce(count(r.batch_id) > 0 AND count(r.batch_id) = count(*) FILTER (WHERE r.batch_status = 'completed'), false) AS completed,
         count(*) FILTER (WHERE r.result_status = 'created') AS n_created,
         count(*) FILTER (WHERE r.result_status = 'updated') AS n_updated,
         count(*) FILTER (WHERE r.result_status = 'failed') AS n_failed,
         count(*) FILTER (WHERE r.result_status = 'skipped') AS n_skipped
  FROM import_batches b LEFT JOIN import_results r ON r.batch_id = b.batch_id
  GROUP BY b.batch_id, b.import_id, b.source_name)
SELECT import_id, min(source_name) AS source_name, count(*) AS batches,
       count(*) FILTER (WHERE completed) AS completed_batches, bool_and(completed) AS finished,
       sum(n_created) AS n_created, sum(n_updated) AS n_updated, sum(n_failed) AS n_failed, sum(n_skipped) AS n_skipped
FROM per_batch GROUP BY import_id
