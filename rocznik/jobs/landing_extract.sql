-- Rows of complete crawls of catalogued variables.
WITH RECURSIVE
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
links AS (
  SELECT * FROM pgx WHERE page_id IN (SELECT min(page_id) FROM pgx GROUP BY crawl, url)
),
starts AS (
  SELECT crawl, url FROM links WHERE page_id IN (SELECT min(page_id) FROM links WHERE page_no = 1 GROUP BY crawl)
),
walk(crawl, url, pos, path) AS (
  SELECT crawl, url, 1, [url] FROM starts
  UNION ALL
  SELECT w.crawl, l2.url, w.pos + 1, list_append(w.path, l2.url)
  FROM walk w
  JOIN links l ON l.crawl = w.crawl AND l.url = w.url
  JOIN links l2 ON l2.crawl = w.crawl AND l2.url = l.next_url
  WHERE l.readable AND NOT list_contains(w.path, l2.url)
),
last_page AS (
  SELECT crawl, max(pos) AS walked, arg_max(url, pos) AS url FROM walk GROUP BY crawl
),
audit AS (
  SELECT c.crawl, CAST(c.variable_id AS INTEGER) AS variable_id, CAST(c.pages AS INTEGER) AS pages,
         CAST(coalesce(lp.walked, 0) AS INTEGER) AS walked,
         CASE WHEN lp.walked IS NULL THEN 'truncated'
              WHEN NOT l.readable THEN 'truncated'
              WHEN l.next_url IS NULL THEN 'complete'
              WHEN l.next_url NOT IN (SELECT url FROM links x WHERE x.crawl = l.crawl) THEN 'truncated'
              ELSE 'looped' END AS verdict
  FROM (SELECT crawl, min(variable_id) AS variable_id, count(*) AS pages FROM links GROUP BY crawl) c
  LEFT JOIN last_page lp ON lp.crawl = c.crawl
  LEFT JOIN links l ON l.crawl = lp.crawl AND l.url = lp.url
),
chosen AS (
  SELECT l.* FROM links l
  JOIN audit a ON a.crawl = l.crawl AND a.verdict = 'complete'
),
units AS (
  SELECT variable_id, unnest(CAST(json_extract(doc, '$.results') AS JSON[])) AS r
  FROM chosen WHERE readable AND json_type(doc, '$.results') = 'ARRAY'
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
