-- The venue of each work whose primary location source is a non-empty JSON object.
WITH s AS (
  SELECT seq, primary_location.source AS src FROM works
  WHERE CASE WHEN json_valid(primary_location.source)
             THEN json_type(primary_location.source) = 'OBJECT' AND len(json_keys(primary_location.source)) > 0
             ELSE false END),
f AS (
  SELECT seq,
    CASE WHEN json_type(src, '$.display_name') = 'VARCHAR' THEN json_extract_string(src, '$.display_name') END AS display_name,
    CASE WHEN json_type(src, '$.type') = 'VARCHAR' THEN json_extract_string(src, '$.type') END AS source_type,
    CASE WHEN json_type(src, '$.issn') = 'ARRAY' THEN CAST(json_extract(src, '$.issn') AS VARCHAR[]) END AS issn,
    CASE WHEN json_type(src, '$.issn_l') = 'VARCHAR' THEN json_extract_string(src, '$.issn_l') END AS issn_l,
    CASE WHEN json_type(src, '$.host_organization_name') = 'VARCHAR' THEN json_extract_string(src, '$.host_organization_name') END AS host
  FROM s)
SELECT seq,
  CASE WHEN NOT (display_name IS NULL OR regexp_full_match(display_name, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(display_name) = 'none') THEN display_name END AS display_name,
  CASE source_type WHEN 'journal' THEN 'journal' WHEN 'repository' THEN 'repository' WHEN 'conference' THEN 'conference'
                   WHEN 'ebook platform' THEN 'ebook_platform' WHEN 'book series' THEN 'book_series' ELSE 'other' END AS venue_type,
  issn,
  CASE WHEN NOT (issn_l IS NULL OR regexp_full_match(issn_l, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(issn_l) = 'none') THEN issn_l END AS issn_l,
  CASE WHEN NOT (host IS NULL OR regexp_full_match(host, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(host) = 'none') THEN host END AS host_organization_name
FROM f
