-- Flattened page rows of catalogued variables from 1999 on.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
),
pg AS (
  SELECT page_id, variable_id, page_no, url, body, fetched_at,
         TRY_CAST(regexp_extract(url, '[?&]crawl=([^&#]*)', 1) AS BIGINT) AS crawl,
         json_valid(body) AS readable,
         CASE WHEN json_valid(body) THEN regexp_replace(body, '([{,]\s*"val"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\s*[,}])', '\1"\2"\3', 'g') END AS doc
  FROM api_pages
),
pgx AS (
  SELECT *, CASE WHEN readable THEN nullif(json_extract_string(doc, '$.links.next'), '') END AS next_url FROM pg
),
units AS (
  SELECT page_id, variable_id, page_no, unnest(CAST(json_extract(doc, '$.results') AS JSON[])) AS r
  FROM pg WHERE readable AND json_type(doc, '$.results') = 'ARRAY'
),
vals AS (
  SELECT page_id, variable_id, page_no, json_extract_string(r, '$.id') AS unit_id, json_extract_string(r, '$.name') AS unit_name,
         unnest(CAST(json_extract(r, '$.values') AS JSON[])) AS x
  FROM units WHERE json_type(r, '$.values') = 'ARRAY'
),
flat AS (
  SELECT page_id, variable_id, page_no, unit_id, unit_name, CAST(json_extract_string(x, '$.year') AS SMALLINT) AS year,
         json_extract_string(x, '$.val') AS value
  FROM vals
)
SELECT page_id, variable_id, page_no, unit_id, unit_name, year, value FROM flat WHERE variable_id IN (SELECT variable_id FROM cat) AND year >= 1999
