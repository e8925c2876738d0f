-- The extra-catalogue flag when is_xpac is true, then one label per topic whose name is a real value.
WITH t AS (
  SELECT seq, unnest(topics) AS topic, unnest(generate_series(1, len(topics))) AS i
  FROM works WHERE topics IS NOT NULL AND len(topics) > 0),
n AS (
  SELECT seq, i, topic,
    CASE WHEN json_valid(topic) AND json_type(topic, '$.display_name') = 'VARCHAR'
         THEN json_extract_string(topic, '$.display_name') END AS name
  FROM t),
a AS (
  SELECT seq, 0 AS i, 'catalog' AS scheme, 'is_xpac' AS label, true AS value, NULL AS data FROM works WHERE is_xpac
  UNION ALL
  SELECT seq, i, 'catalog:topic', name, true, topic FROM n
  WHERE NOT (name IS NULL OR regexp_full_match(name, '(?i)[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(null)?[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') OR lower(name) = 'none'))
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) AS INTEGER) AS ordinal, scheme, label, value, data FROM a
