-- Identifiers, venue host, pagination and list sizes of each work, null-safe.
SELECT seq,
  CASE WHEN regexp_matches(ids.catalog, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.catalog, '([^/]*)$', 1)
       WHEN regexp_matches(ids.catalog, '(?is)^https?://.') THEN '' ELSE ids.catalog END AS work_id,
  ids.doi AS raw_doi,
  CASE WHEN regexp_full_match(CASE WHEN regexp_matches(ids.pmid, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.pmid, '([^/]*)$', 1)
                                   WHEN regexp_matches(ids.pmid, '(?is)^https?://.') THEN '' ELSE ids.pmid END, '-?[0-9]+')
       THEN try_cast(CASE WHEN regexp_matches(ids.pmid, '(?is)^https?://[^/]*/') THEN regexp_extract(ids.pmid, '([^/]*)$', 1)
                          ELSE ids.pmid END AS BIGINT) END AS pubmed_id,
  ids.mag AS mag, ids.pmcid AS pmcid,
  CASE WHEN json_valid(primary_location.source) AND json_type(primary_location.source, '$.host_organization_name') = 'VARCHAR'
       THEN json_extract_string(primary_location.source, '$.host_organization_name') END AS host_organization_name,
  biblio.volume AS volume, biblio.issue AS issue, biblio.first_page AS first_page, biblio.last_page AS last_page,
  is_xpac, is_retracted,
  CAST(coalesce(len(authorships), 0) AS INTEGER) AS n_authorships, CAST(coalesce(len(locations), 0) AS INTEGER) AS n_locations,
  CAST(coalesce(len(topics), 0) AS INTEGER) AS n_topics, CAST(coalesce(len(referenced_works), 0) AS INTEGER) AS n_referenced,
  CAST(coalesce(len(related_works), 0) AS INTEGER) AS n_related
FROM works
