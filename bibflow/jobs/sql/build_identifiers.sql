-- Typed identifiers in fixed order (work id, DOI, PubMed, MAG, PMC) of works whose work id is absent or
-- well formed, numbered among the emitted ones.
WITH b AS (
  SELECT seq, ids,
    CASE WHEN regexp_matches(ids.catalog, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.catalog, '([^/]*)$', 1)
         WHEN regexp_matches(ids.catalog, '(?is)^https?://.') THEN '' ELSE ids.catalog END AS w,
    CASE WHEN regexp_matches(ids.pmid, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.pmid, '([^/]*)$', 1)
         WHEN regexp_matches(ids.pmid, '(?is)^https?://.') THEN '' ELSE ids.pmid END AS p_text,
    regexp_replace(ids.doi, '(?i)^https?://(dx\.)?doi\.org/', '') AS d
  FROM works),
f AS (
  SELECT seq, ids, w, d,
    (w IS NULL OR regexp_full_match(w, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(w) = 'none') AS w_absent,
    CASE WHEN regexp_full_match(p_text, '-?[0-9]+') THEN try_cast(p_text AS BIGINT) END AS p,
    NOT (ids.doi IS NULL OR regexp_full_match(ids.doi, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(ids.doi) = 'none')
      AND regexp_full_match(d, '10\.[0-9]{4,9}/[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS d_ok,
    NOT (ids.mag IS NULL OR regexp_full_match(ids.mag, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(ids.mag) = 'none') AS mag_ok,
    NOT (ids.pmcid IS NULL OR regexp_full_match(ids.pmcid, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(ids.pmcid) = 'none') AS pmc_ok
  FROM b),
k AS (SELECT * FROM f WHERE w_absent OR regexp_full_match(w, 'W[0-9]+')),
i AS (
  SELECT seq, 1 AS o, w AS identifier, 'catalog' AS identifier_type, NULL AS other_identifier_name FROM k WHERE NOT w_absent
  UNION ALL SELECT seq, 2, d, 'doi', NULL FROM k WHERE d_ok
  UNION ALL SELECT seq, 3, CAST(p AS VARCHAR), 'pm_id', NULL FROM k WHERE p IS NOT NULL
  UNION ALL SELECT seq, 4, ids.mag, 'other', 'Microsoft Academic Graph ID' FROM k WHERE mag_ok
  UNION ALL SELECT seq, 5, ids.pmcid, 'other', 'Pubmed Central ID' FROM k WHERE pmc_ok)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY o) AS INTEGER) AS ordinal, identifier, identifier_type,
       other_identifier_name
FROM i
