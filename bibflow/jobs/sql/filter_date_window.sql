-- Works created from 2024-03-01 to 2024-03-31 inclusive, by their valid created date.
WITH d AS (
  SELECT seq, CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00(\.0+)?)?')
                   THEN try_strptime(substr(created_date, 1, 10), '%Y-%m-%d')::DATE END AS work_date
  FROM works)
SELECT seq, work_date FROM d WHERE work_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
