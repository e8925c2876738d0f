-- Schema violations of each landed work: required id and created_date, and the JSON type of every
-- declared member that is present and not null.
WITH p AS (SELECT DISTINCT * FROM work_pages),
r AS (
  SELECT request_id, slice_date, page_no, body FROM p
  WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' ELSE false END),
e AS (
  SELECT request_id, slice_date, page_no, CAST(i AS INTEGER) AS position, json_extract(body, '$.results[' || i || ']') AS w
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM r)),
o AS (SELECT * FROM e WHERE json_type(w) = 'OBJECT'),
m AS (
  SELECT request_id, slice_date, page_no, position, w, unnest(json_keys(w)) AS field FROM o),
t AS (
  SELECT *, json_type(w, '$."' || field || '"') AS kind,
         CASE WHEN json_type(w, '$."' || field || '"') = 'VARCHAR' THEN json_extract_string(w, '$."' || field || '"') END AS txt
  FROM m),
k AS (
  SELECT *,
    CASE
      WHEN field = 'id' THEN kind = 'VARCHAR'
      WHEN field IN ('created_date', 'publication_date') THEN
        regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00(\.0+)?)?') AND try_strptime(substr(txt, 1, 10), '%Y-%m-%d') IS NOT NULL
      WHEN field = 'updated_date' THEN
        regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?')
        AND try_strptime(substr(txt, 1, 10), '%Y-%m-%d') IS NOT NULL
      WHEN field IN ('doi', 'title', 'display_name', 'language', 'type', 'type_crossref', 'cited_by_api_url') THEN kind = 'VARCHAR'
      WHEN field IN ('publication_year', 'cited_by_count', 'countries_distinct_count', 'institutions_distinct_count',
                     'locations_count', 'referenced_works_count') THEN kind IN ('BIGINT', 'UBIGINT') OR regexp_full_match(txt, '[0-9]+')
      WHEN field = 'fwci' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      WHEN field IN ('has_fulltext', 'is_retracted', 'is_paratext', 'is_xpac') THEN kind = 'BOOLEAN'
      WHEN field IN ('ids', 'biblio', 'primary_location', 'open_access', 'apc_list', 'apc_paid', 'citation_normalized_percentile',
                     'primary_topic', 'best_oa_location', 'abstract_inverted_index') THEN kind = 'OBJECT'
      ELSE kind = 'ARRAY' END AS ok
  FROM t
  WHERE field IN ('id', 'created_date', 'doi', 'title', 'display_name', 'language', 'type', 'type_crossref', 'cited_by_api_url',
                  'publication_year', 'cited_by_count', 'countries_distinct_count', 'institutions_distinct_count', 'locations_count',
                  'referenced_works_count', 'fwci', 'has_fulltext', 'is_retracted', 'is_paratext', 'is_xpac', 'publication_date',
                  'updated_date', 'ids', 'biblio', 'primary_location', 'open_access', 'apc_list', 'apc_paid',
                  'citation_normalized_percentile', 'primary_topic', 'best_oa_location', 'abstract_inverted_index', 'indexed_in',
                  'authorships', 'corresponding_author_ids', 'corresponding_institution_ids', 'topics', 'keywords', 'concepts',
                  'mesh', 'locations', 'sustainable_development_goals', 'grants', 'datasets', 'versions', 'referenced_works',
                  'related_works', 'counts_by_year'))
SELECT request_id, slice_date, page_no, position, field,
       CASE WHEN kind = 'NULL' THEN 'missing' ELSE 'wrong_type' END AS problem
FROM k WHERE (kind = 'NULL' AND field IN ('id', 'created_date')) OR (kind <> 'NULL' AND NOT coalesce(ok, false))
UNION ALL
SELECT e.request_id, e.slice_date, e.page_no, e.position, f.field, 'missing'
FROM e, (VALUES ('id'), ('created_date')) f(field)
WHERE json_type(e.w) <> 'OBJECT' OR json_type(e.w, '$."' || f.field || '"') IS NULL
