-- DOIs without the resolver prefix, classed absent, valid or invalid.
WITH t AS (
  SELECT seq, ids, ids.doi AS raw_doi, regexp_replace(ids.doi, '(?i)^https?://(dx\.)?doi\.org/', '') AS stripped,
         ids IS NULL OR ids.doi IS NULL
           OR regexp_full_match(ids.doi, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
           OR lower(ids.doi) = 'none' AS absent
  FROM works)
SELECT seq,
  CASE WHEN NOT absent AND regexp_full_match(stripped, '10\.[0-9]{4,9}/[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') THEN stripped END AS doi,
  CASE WHEN absent THEN 'absent'
       WHEN regexp_full_match(stripped, '10\.[0-9]{4,9}/[^\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') THEN 'valid'
       ELSE 'invalid' END AS doi_class,
  raw_doi
FROM t
