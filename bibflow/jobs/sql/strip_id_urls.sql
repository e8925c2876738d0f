-- Work-id and PubMed-id URLs reduced to the text after their last slash.
SELECT seq,
  CASE WHEN regexp_matches(ids.catalog, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.catalog, '([^/]*)$', 1)
       WHEN regexp_matches(ids.catalog, '(?is)^https?://.') THEN '' ELSE ids.catalog END AS work_id_text,
  CASE WHEN regexp_matches(ids.pmid, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.pmid, '([^/]*)$', 1)
       WHEN regexp_matches(ids.pmid, '(?is)^https?://.') THEN '' ELSE ids.pmid END AS pmid_text
FROM works
