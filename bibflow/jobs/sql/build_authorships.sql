-- Authors with a non-empty name and a first, middle or last position, numbered in author order.
WITH e AS (
  SELECT seq, unnest(authorships) AS a, unnest(generate_series(1, len(authorships))) AS i
  FROM works WHERE authorships IS NOT NULL AND len(authorships) > 0)
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) AS INTEGER) AS ordinal,
       a.author.display_name AS display_name, a.author.orcid AS orcid, a.author_position AS position
FROM e
WHERE a.author IS NOT NULL AND a.author.display_name IS NOT NULL AND a.author.display_name <> ''
  AND a.author_position IN ('first', 'middle', 'last')
