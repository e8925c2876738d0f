-- Title, counts, valid dates, publisher (unscrubbed host name), venue presence and kept-author count.
WITH w AS (
  SELECT *, primary_location.source AS src,
    CASE WHEN json_valid(primary_location.source)
         THEN json_type(primary_location.source) = 'OBJECT' AND len(json_keys(primary_location.source)) > 0
         ELSE false END AS has_venue
  FROM works)
SELECT seq, title, cited_by_count,
  CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00(\.0+)?)?')
       THEN try_strptime(substr(created_date, 1, 10), '%Y-%m-%d')::DATE END AS created_date,
  CASE WHEN regexp_full_match(updated_date,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?')
       THEN try_strptime(substr(updated_date, 1, 10), '%Y-%m-%d')::DATE END AS updated_date,
  CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00(\.0+)?)?')
       THEN try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d')::DATE END AS publication_date,
  publication_year,
  CASE WHEN json_valid(src) THEN CASE WHEN json_type(src, '$.host_organization_name') = 'VARCHAR'
       THEN json_extract_string(src, '$.host_organization_name') END END AS publisher,
  has_venue,
  CAST(coalesce(len(list_filter(authorships, lambda a: a.author IS NOT NULL AND a.author.display_name <> ''
       AND a.author_position IN ('first', 'middle', 'last'))), 0) AS INTEGER) AS n_authors
FROM w
