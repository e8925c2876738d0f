-- The calendar date written in an ISO datetime, with no zone conversion.
SELECT seq,
  CASE WHEN regexp_full_match(updated_date,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?')
       THEN try_strptime(substr(updated_date, 1, 10), '%Y-%m-%d')::DATE END AS updated_on
FROM works
