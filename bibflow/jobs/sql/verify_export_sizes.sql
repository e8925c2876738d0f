-- Stored part sizes against the UTF-8 bytes of their lines (each plus a newline).
WITH totals AS (
  SELECT container, path, count(*) AS n_lines, sum(octet_length(encode(line)) + 1) AS line_bytes
  FROM export_lines GROUP BY container, path)
SELECT f.container, f.path, f.size_bytes, coalesce(t.n_lines, 0) AS n_lines, coalesce(t.line_bytes, 0) AS line_bytes,
       CASE WHEN f.size_bytes = 0 AND coalesce(t.n_lines, 0) = 0 THEN 'empty'
            WHEN f.size_bytes = coalesce(t.line_bytes, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM stored_files f LEFT JOIN totals t ON t.container = f.container AND t.path = f.path
WHERE starts_with(f.path, 'exports/') AND ends_with(f.path, '.jsonl')
