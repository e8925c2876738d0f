-- PubMed ids as 64-bit integers after URL stripping; anything else is null.
WITH t AS (
  SELECT seq, CASE WHEN regexp_matches(ids.pmid, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.pmid, '([^/]*)$', 1)
                   WHEN regexp_matches(ids.pmid, '(?is)^https?://.') THEN '' ELSE ids.pmid END AS p
  FROM works)
SELECT seq, CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN try_cast(p AS BIGINT) END AS pubmed_id FROM t
