-- Text from a word -> positions index: per distinct position the word of the later map entry, in
-- position order, joined by single spaces; no index gives the empty string.
WITH m AS (SELECT seq, map_entries(abstract_inverted_index) AS es FROM works),
e AS (SELECT seq, unnest(es) AS en, unnest(generate_series(1, len(es))) AS ent FROM m WHERE len(es) > 0),
p AS (SELECT seq, ent, en.key AS word, unnest(en.value) AS pos FROM e),
k AS (SELECT seq, pos, arg_max(word, ent) AS word FROM p WHERE pos IS NOT NULL GROUP BY seq, pos),
t AS (SELECT seq, string_agg(word, ' ' ORDER BY pos) AS abstract FROM k GROUP BY seq)
SELECT w.seq, coalesce(t.abstract, '') AS abstract FROM works w LEFT JOIN t ON t.seq = w.seq
