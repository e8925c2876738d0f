-- Rebuilt abstracts (catalog source) that are not placeholders, tagged as uninverted.
WITH m AS (SELECT seq, map_entries(abstract_inverted_index) AS es FROM works),
e AS (SELECT seq, unnest(es) AS en, unnest(generate_series(1, len(es))) AS ent FROM m WHERE len(es) > 0),
p AS (SELECT seq, ent, en.key AS word, unnest(en.value) AS pos FROM e),
k AS (SELECT seq, pos, arg_max(word, ent) AS word FROM p WHERE pos IS NOT NULL GROUP BY seq, pos),
t AS (SELECT seq, string_agg(word, ' ' ORDER BY pos) AS abstract FROM k GROUP BY seq)
SELECT seq, 'uninverted' AS process, abstract FROM t
WHERE NOT (regexp_full_match(abstract, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(abstract) = 'none')
