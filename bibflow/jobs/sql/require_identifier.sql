-- A work is kept when it has a non-empty work id or DOI, or a PubMed id other than 0.
WITH b AS (
  SELECT seq, ids,
    CASE WHEN regexp_matches(ids.catalog, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.catalog, '([^/]*)$', 1)
         WHEN regexp_matches(ids.catalog, '(?is)^https?://.') THEN '' ELSE ids.catalog END AS w,
    CASE WHEN regexp_matches(ids.pmid, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.pmid, '([^/]*)$', 1)
         WHEN regexp_matches(ids.pmid, '(?is)^https?://.') THEN '' ELSE ids.pmid END AS p_text
  FROM works)
SELECT seq, ids IS NOT NULL AND (coalesce(w, '') <> '' OR coalesce(ids.doi, '') <> ''
  OR coalesce(CASE WHEN regexp_full_match(p_text, '-?[0-9]+') THEN try_cast(p_text AS BIGINT) END, 0) <> 0) AS kept
FROM b
