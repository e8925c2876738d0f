-- The venue source's `type` member (when a JSON string) mapped onto the five venue types.
WITH t AS (
  SELECT seq, CASE WHEN json_valid(primary_location.source) AND json_type(primary_location.source, '$.type') = 'VARCHAR'
                   THEN json_extract_string(primary_location.source, '$.type') END AS source_type
  FROM works)
SELECT seq, source_type,
  CASE source_type WHEN 'journal' THEN 'journal' WHEN 'repository' THEN 'repository' WHEN 'conference' THEN 'conference'
                   WHEN 'ebook platform' THEN 'ebook_platform' WHEN 'book series' THEN 'book_series' ELSE 'other' END AS venue_type
FROM t
