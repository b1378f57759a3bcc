-- Every landed page: readable, result and value counts, next link.
WITH
pg AS (
  SELECT page_id, variable_id, page_no, url, body, fetched_at,
         TRY_CAST(regexp_extract(url, '[?&]crawl=([^&#]*)', 1) AS BIGINT) AS crawl,
         json_valid(body) AS readable,
         CASE WHEN json_valid(body) THEN regexp_replace(body, '([{,]\s*"val"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\s*[,}])', '\1"\2"\3', 'g') END AS doc
  FROM api_pages
),
pgx AS (
  SELECT *, CASE WHEN readable THEN nullif(json_extract_string(doc, '$.links.next'), '') END AS next_url FROM pg
)
SELECT page_id, variable_id, page_no, crawl, readable,
       CAST(CASE WHEN readable AND json_type(doc, '$.results') = 'ARRAY' THEN json_array_length(doc, '$.results') ELSE 0 END AS INTEGER) AS results_count,
       CAST(coalesce((SELECT sum(CASE WHEN json_type(r, '$.values') = 'ARRAY' THEN json_array_length(r, '$.values') ELSE 0 END)
                      FROM (SELECT unnest(CAST(json_extract(doc, '$.results') AS JSON[])) AS r) t
                      WHERE readable AND json_type(doc, '$.results') = 'ARRAY'), 0) AS INTEGER) AS value_count,
       CASE WHEN readable THEN nullif(json_extract_string(doc, '$.links.next'), '') END AS next_url
FROM pg
