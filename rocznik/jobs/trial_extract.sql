-- Rows of the first three pages of every catalogued crawl.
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
trial AS (
  SELECT * FROM pg WHERE page_no BETWEEN 1 AND 3
    AND page_id IN (SELECT min(page_id) FROM pg WHERE page_no BETWEEN 1 AND 3 GROUP BY crawl, url)
),
units AS (
  SELECT variable_id, unnest(CAST(json_extract(doc, '$.results') AS JSON[])) AS r
  FROM trial WHERE readable AND json_type(doc, '$.results') = 'ARRAY'
),
vals AS (
  SELECT variable_id, json_extract_string(r, '$.id') AS unit_id, json_extract_string(r, '$.name') AS unit_name,
         unnest(CAST(json_extract(r, '$.values') AS JSON[])) AS x
  FROM units WHERE json_type(r, '$.values') = 'ARRAY'
),
flat AS (
  SELECT variable_id, unit_id, unit_name, CAST(json_extract_string(x, '$.year') AS SMALLINT) AS year,
         json_extract_string(x, '$.val') AS value
  FROM vals
),
extracted AS (
  SELECT f.variable_id, f.unit_id, f.unit_name, f.year, f.value,
         CASE WHEN c.is_anchor THEN substr(f.unit_id, 3, 2) || substr(f.unit_id, 8, 5) END AS area_code
  FROM flat f JOIN cat c ON c.variable_id = f.variable_id
  WHERE f.year >= 1999
)
SELECT * FROM extracted
