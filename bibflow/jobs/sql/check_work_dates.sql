-- Created and publication dates that are present but not a (midnight) calendar date.
WITH d AS (
  SELECT seq, 'created_date' AS field, created_date AS value FROM works
  UNION ALL
  SELECT seq, 'publication_date', publication_date FROM works)
SELECT seq, field, value FROM d
WHERE value IS NOT NULL
  AND (NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00(\.0+)?)?')
       OR try_strptime(substr(value, 1, 10), '%Y-%m-%d') IS NULL)
