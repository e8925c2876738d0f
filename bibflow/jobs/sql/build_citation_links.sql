-- Valid cited-work ids in stored order, numbered among the valid ones.
WITH e AS (
  SELECT seq, i, CASE WHEN regexp_matches(x, '(?is)^https?://[^/]*/') THEN regexp_extract(x, '([^/]*)$', 1)
                      WHEN regexp_matches(x, '(?is)^https?://.') THEN '' ELSE x END AS id
  FROM (SELECT seq, unnest(referenced_works) AS x, unnest(generate_series(1, len(referenced_works))) AS i
        FROM works WHERE referenced_works IS NOT NULL AND len(referenced_works) > 0))
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) AS INTEGER) AS ordinal, id AS identifier,
       'catalog' AS identifier_type, 'cites' AS association_type
FROM e WHERE regexp_full_match(id, 'W[0-9]+')
