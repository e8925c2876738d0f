-- Locations with placeholder or non-text fields nulled, dropped when a remaining landing or PDF URL is
-- malformed, numbered among the kept ones; the venue object as extra when non-empty.
WITH l AS (
  SELECT seq, unnest(locations) AS loc, unnest(generate_series(1, len(locations))) AS i
  FROM works WHERE locations IS NOT NULL AND len(locations) > 0),
o AS (SELECT * FROM l WHERE CASE WHEN json_valid(loc) THEN json_type(loc) = 'OBJECT' ELSE false END),
f AS (
  SELECT seq, i,
    CASE WHEN json_type(loc, '$.is_oa') IS NULL THEN false WHEN json_type(loc, '$.is_oa') = 'NULL' THEN NULL
         WHEN json_type(loc, '$.is_oa') = 'BOOLEAN' THEN CAST(json_extract(loc, '$.is_oa') AS BOOLEAN) END AS is_oa,
    CASE WHEN json_type(loc, '$.version') = 'VARCHAR' THEN json_extract_string(loc, '$.version') END AS version,
    CASE WHEN json_type(loc, '$.landing_page_url') = 'VARCHAR' THEN json_extract_string(loc, '$.landing_page_url') END AS landing_page_url,
    CASE WHEN json_type(loc, '$.pdf_url') = 'VARCHAR' THEN json_extract_string(loc, '$.pdf_url') END AS pdf_url,
    CASE WHEN json_type(loc, '$.license') = 'VARCHAR' THEN json_extract_string(loc, '$.license') END AS license,
    CASE WHEN json_type(loc, '$.source') = 'OBJECT' AND len(json_keys(json_extract(loc, '$.source'))) > 0
         THEN CAST(json_extract(loc, '$.source') AS VARCHAR) END AS extra
  FROM o),
s AS (
  SELECT seq, i, is_oa,
    CASE WHEN NOT (version IS NULL OR regexp_full_match(version, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(version) = 'none') THEN version END AS version,
    CASE WHEN NOT (landing_page_url IS NULL OR regexp_full_match(landing_page_url, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(landing_page_url) = 'none') THEN landing_page_url END AS landing_page_url,
    CASE WHEN NOT (pdf_url IS NULL OR regexp_full_match(pdf_url, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(pdf_url) = 'none') THEN pdf_url END AS pdf_url,
    CASE WHEN NOT (license IS NULL OR regexp_full_match(license, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(license) = 'none') THEN license END AS license,
    extra
  FROM f)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) AS INTEGER) AS ordinal, is_oa, version, landing_page_url,
       pdf_url, license, extra
FROM s
WHERE (landing_page_url IS NULL OR regexp_full_match(landing_page_url, '(?is)https?://[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}/?#\[\]]+([/?#].*)?'))
  AND (pdf_url IS NULL OR regexp_full_match(pdf_url, '(?is)https?://[^\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}/?#\[\]]+([/?#].*)?'))
