-- Valid cited ids of works with status ok or repaired and a well-formed work id, in stored order.
WITH s AS (
WITH base AS (
  SELECT seq, ids, created_date, publication_date,
    CASE WHEN regexp_matches(ids.catalog, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.catalog, '([^/]*)$', 1)
         WHEN regexp_matches(ids.catalog, '(?is)^https?://.') THEN '' ELSE ids.catalog END AS w,
    ids.doi AS d,
    CASE WHEN regexp_matches(ids.pmid, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.pmid, '([^/]*)$', 1)
         WHEN regexp_matches(ids.pmid, '(?is)^https?://.') THEN '' ELSE ids.pmid END AS p_text
  FROM works),
flags AS (
  SELECT *,
    CASE WHEN regexp_full_match(p_text, '-?[0-9]+') THEN try_cast(p_text AS BIGINT) END AS p,
    (w IS NULL OR regexp_full_match(w, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(w) = 'none') AS w_placeholder,
    (d IS NULL OR regexp_full_match(d, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(d) = 'none') AS d_placeholder,
    regexp_full_match(regexp_replace(d, '(?i)^https?://(dx\.)?doi\.org/', ''), '10\.[0-9]{4,9}/[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS d_shape,
    (created_date IS NOT NULL AND (NOT regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00(\.0+)?)?')
        OR try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') IS NULL))
    OR (publication_date IS NOT NULL AND (NOT regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00(\.0+)?)?')
        OR try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d') IS NULL)) AS bad_date
  FROM base),
c AS (
  SELECT *,
    ids IS NULL OR ((w IS NULL OR w = '') AND (d IS NULL OR d = '') AND coalesce(p, 0) = 0) AS no_id,
    NOT w_placeholder AND NOT regexp_full_match(w, 'W[0-9]+') AS bad_w,
    ids IS NOT NULL AND NOT d_placeholder AND NOT coalesce(d_shape, false) AS bad_doi,
    (w IS NULL OR w = '') AND coalesce(p, 0) = 0 AS only_doi
  FROM flags)
SELECT seq,
  CASE WHEN no_id OR bad_w THEN 'fatal' WHEN bad_doi AND (only_doi OR bad_date) THEN 'dropped'
       WHEN bad_doi THEN 'repaired' WHEN bad_date THEN 'fatal' ELSE 'ok' END AS status,
  CASE WHEN no_id THEN 'no_identifier' WHEN bad_w THEN 'bad_work_id' WHEN bad_doi AND only_doi THEN 'doi_and_no_identifier'
       WHEN bad_doi AND bad_date THEN 'doi_and_bad_date' WHEN bad_doi THEN 'invalid_doi' WHEN bad_date THEN 'bad_date' END AS reason,
  CASE WHEN NOT no_id AND NOT bad_w AND bad_doi THEN d END AS invalid_doi
FROM c
),
w AS (
  SELECT works.seq, referenced_works,
    CASE WHEN regexp_matches(ids.catalog, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.catalog, '([^/]*)$', 1)
         WHEN regexp_matches(ids.catalog, '(?is)^https?://.') THEN '' ELSE ids.catalog END AS work_id
  FROM works JOIN s ON s.seq = works.seq WHERE s.status IN ('ok', 'repaired')),
e AS (
  SELECT seq, work_id, i, CASE WHEN regexp_matches(x, '(?is)^https?://[^/]*/') THEN regexp_extract(x, '([^/]*)$', 1)
                               WHEN regexp_matches(x, '(?is)^https?://.') THEN '' ELSE x END AS id
  FROM (SELECT seq, work_id, unnest(referenced_works) AS x, unnest(generate_series(1, len(referenced_works))) AS i
        FROM w WHERE regexp_full_match(work_id, 'W[0-9]+') AND referenced_works IS NOT NULL AND len(referenced_works) > 0))
SELECT seq, work_id AS citing_id, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) AS INTEGER) AS ordinal, id AS cited_id
FROM e WHERE regexp_full_match(id, 'W[0-9]+')
