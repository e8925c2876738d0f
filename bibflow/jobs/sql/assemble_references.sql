-- Enhancements of each convertible work in fixed order (bibliographic, abstract, location, annotation,
-- related and cited associations), in the catalog envelope.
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
c AS (SELECT w.* FROM works w JOIN s ON s.seq = w.seq WHERE s.status IN ('ok', 'repaired')),
m AS (SELECT seq, map_entries(abstract_inverted_index) AS es FROM c),
e AS (SELECT seq, unnest(es) AS en, unnest(generate_series(1, len(es))) AS ent FROM m WHERE len(es) > 0),
p AS (SELECT seq, ent, en.key AS word, unnest(en.value) AS pos FROM e),
k AS (SELECT seq, pos, arg_max(word, ent) AS word FROM p WHERE pos IS NOT NULL GROUP BY seq, pos),
ab AS (SELECT seq, string_agg(word, ' ' ORDER BY pos) AS abstract FROM k GROUP BY seq),
l AS (SELECT seq, unnest(locations) AS loc FROM c WHERE len(locations) > 0),
lf AS (
  SELECT seq,
    CASE WHEN json_type(loc, '$.landing_page_url') = 'VARCHAR' THEN json_extract_string(loc, '$.landing_page_url') END AS lu,
    CASE WHEN json_type(loc, '$.pdf_url') = 'VARCHAR' THEN json_extract_string(loc, '$.pdf_url') END AS pu
  FROM l WHERE CASE WHEN json_valid(loc) THEN json_type(loc) = 'OBJECT' ELSE false END),
lc AS (
  SELECT seq,
    CASE WHEN NOT (lu IS NULL OR regexp_full_match(lu, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(lu) = 'none') THEN lu END AS lu,
    CASE WHEN NOT (pu IS NULL OR regexp_full_match(pu, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(pu) = 'none') THEN pu END AS pu
  FROM lf),
lk AS (
  SELECT DISTINCT seq FROM lc
  WHERE (lu IS NULL OR regexp_full_match(lu, '(?is)https?://[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}/?#\[\]]+([/?#].*)?'))
    AND (pu IS NULL OR regexp_full_match(pu, '(?is)https?://[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}/?#\[\]]+([/?#].*)?'))),
t AS (SELECT seq, unnest(topics) AS topic FROM c WHERE len(topics) > 0),
tk AS (
  SELECT DISTINCT seq FROM (
    SELECT seq, CASE WHEN json_valid(topic) AND json_type(topic, '$.display_name') = 'VARCHAR'
                     THEN json_extract_string(topic, '$.display_name') END AS name FROM t)
  WHERE NOT (name IS NULL OR regexp_full_match(name, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(name) = 'none')),
rel AS (
  SELECT DISTINCT seq FROM (SELECT seq, unnest(related_works) AS x FROM c WHERE len(related_works) > 0)
  WHERE regexp_full_match(CASE WHEN regexp_matches(x, '(?is)^https?://[^/]*/') THEN regexp_extract(x, '([^/]*)$', 1)
                               WHEN regexp_matches(x, '(?is)^https?://.') THEN '' ELSE x END, 'W[0-9]+')),
cit AS (
  SELECT DISTINCT seq FROM (SELECT seq, unnest(referenced_works) AS x FROM c WHERE len(referenced_works) > 0)
  WHERE regexp_full_match(CASE WHEN regexp_matches(x, '(?is)^https?://[^/]*/') THEN regexp_extract(x, '([^/]*)$', 1)
                               WHEN regexp_matches(x, '(?is)^https?://.') THEN '' ELSE x END, 'W[0-9]+')),
kinds AS (
  SELECT seq, 1 AS o, 'bibliographic' AS enhancement_type, NULL AS association_type FROM c
  UNION ALL SELECT seq, 2, 'abstract', NULL FROM ab
      WHERE NOT (regexp_full_match(abstract, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(abstract) = 'none')
  UNION ALL SELECT seq, 3, 'location', NULL FROM lk
  UNION ALL SELECT seq, 4, 'annotation', NULL FROM (SELECT seq FROM c WHERE is_xpac UNION SELECT seq FROM tk)
  UNION ALL SELECT seq, 5, 'reference_association', 'is_similar_to' FROM rel
  UNION ALL SELECT seq, 6, 'reference_association', 'cites' FROM cit)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY o) AS INTEGER) AS ordinal, enhancement_type, association_type,
       'catalog' AS source, 'public' AS visibility,
       (SELECT processor_version FROM import_profiles WHERE import_source = 'catalog') AS robot_version
FROM kinds
