-- The fact after all loads; missing measures take the last value they had at any earlier point.
WITH
staged AS (
  SELECT o.run_id, o.unit_id, CAST(o.year AS SMALLINT) AS year, o.value,
         CASE WHEN c.is_anchor THEN o.area_code END AS area_code, c.source, c.value_kind, c.fact_column, c.is_anchor
  FROM observations o JOIN measure_catalog c ON c.variable_id = o.variable_id
),
first_codes AS (
  SELECT unit_id, run_id AS since, min(area_code) AS area_code
  FROM staged WHERE is_anchor AND area_code <> '' AND unit_id NOT IN (SELECT unit_id FROM stored_unit_map)
  GROUP BY unit_id, run_id
  QUALIFY run_id = min(run_id) OVER (PARTITION BY unit_id)
),
backfilled AS (
  SELECT s.* REPLACE (coalesce(s.area_code, m.area_code, CASE WHEN n.since <= s.run_id THEN n.area_code END) AS area_code)
  FROM staged s
  LEFT JOIN stored_unit_map m ON m.unit_id = s.unit_id
  LEFT JOIN first_codes n ON n.unit_id = s.unit_id
),
reg_ok AS (
  SELECT * FROM registry
  WHERE trim(woj) <> '' AND trim(rodz) <> ''
    AND isfinite(try_cast(trim(woj) AS DOUBLE)) AND isfinite(try_cast(trim(rodz) AS DOUBLE))
),
reg_codes AS (
  SELECT woj, pow, gmi, rodz, nazwa, nazwa_dod, stan_na,
         printf('%02d%02d%02d%d',
                CAST(trunc(CAST(trim(woj) AS DOUBLE)) AS BIGINT),
                CASE WHEN pow IS NULL OR trim(pow) = '' OR isnan(try_cast(trim(pow) AS DOUBLE)) THEN 0 ELSE CAST(trunc(CAST(trim(pow) AS DOUBLE)) AS BIGINT) END,
                CASE WHEN gmi IS NULL OR trim(gmi) = '' OR isnan(try_cast(trim(gmi) AS DOUBLE)) THEN 0 ELSE CAST(trunc(CAST(trim(gmi) AS DOUBLE)) AS BIGINT) END,
                CAST(trunc(CAST(trim(rodz) AS DOUBLE)) AS BIGINT)) AS area_code
  FROM reg_ok
),
kept AS (
  SELECT *, CASE WHEN value_kind = 'count' THEN CASE WHEN regexp_replace(value, '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(value, '[^0-9]', '', 'g') AS DECIMAL(38,2)) END ELSE CASE WHEN regexp_full_match(regexp_replace(replace(value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DECIMAL(38,2)) END END AS num
  FROM backfilled
  WHERE area_code <> '' AND (area_code IN (SELECT area_code FROM stored_area) OR area_code IN (SELECT area_code FROM reg_codes))
),
batch AS (
  SELECT run_id, area_code, year,
         CAST(max(CASE WHEN fact_column = 'population' THEN num END) AS DECIMAL(18,2)) AS population,
         CAST(max(CASE WHEN fact_column = 'readers' THEN num END) AS BIGINT) AS readers,
         CAST(max(CASE WHEN fact_column = 'loans' THEN num END) AS BIGINT) AS loans,
         CAST(max(CASE WHEN fact_column = 'holdings' THEN num END) AS BIGINT) AS holdings,
         CAST(max(CASE WHEN fact_column = 'branches' THEN num END) AS INTEGER) AS branches,
         CAST(max(CASE WHEN fact_column = 'spending' THEN num END) AS DECIMAL(18,2)) AS spending
  FROM kept GROUP BY run_id, area_code, year
),
points AS (
  SELECT CAST(NULL AS INTEGER) AS run_id, area_code, year, population, readers, loans, holdings, branches, spending FROM stored_fact
  UNION ALL
  SELECT run_id, area_code, year, population, readers, loans, holdings, branches, spending FROM batch
),
changes AS (
  SELECT *, row_number() OVER w = 1 OR population IS DISTINCT FROM lag(population) OVER w
            OR readers IS DISTINCT FROM lag(readers) OVER w OR loans IS DISTINCT FROM lag(loans) OVER w
            OR holdings IS DISTINCT FROM lag(holdings) OVER w OR branches IS DISTINCT FROM lag(branches) OVER w
            OR spending IS DISTINCT FROM lag(spending) OVER w AS is_new
  FROM points WINDOW w AS (PARTITION BY area_code, year ORDER BY run_id NULLS FIRST)
),
states AS (
  SELECT area_code, year, run_id AS since_run,
         lead(run_id) OVER (PARTITION BY area_code, year ORDER BY run_id NULLS FIRST) AS until_run,
         population, readers, loans, holdings, branches, spending
  FROM changes WHERE is_new
),
latest AS (
  SELECT * FROM states WHERE until_run IS NULL
),
known AS (
  SELECT area_code, year,
         arg_max(population, coalesce(since_run, -1)) FILTER (WHERE population IS NOT NULL) AS population,
         arg_max(readers, coalesce(since_run, -1)) FILTER (WHERE readers IS NOT NULL) AS readers,
         arg_max(loans, coalesce(since_run, -1)) FILTER (WHERE loans IS NOT NULL) AS loans,
         arg_max(holdings, coalesce(since_run, -1)) FILTER (WHERE holdings IS NOT NULL) AS holdings,
         arg_max(branches, coalesce(since_run, -1)) FILTER (WHERE branches IS NOT NULL) AS branches,
         arg_max(spending, coalesce(since_run, -1)) FILTER (WHERE spending IS NOT NULL) AS spending
  FROM states GROUP BY area_code, year
)
SELECT k.*, list_sort(list_filter([
         CASE WHEN l.population IS NULL AND k.population IS NOT NULL THEN 'population' END,
         CASE WHEN l.readers IS NULL AND k.readers IS NOT NULL THEN 'readers' END,
         CASE WHEN l.loans IS NULL AND k.loans IS NOT NULL THEN 'loans' END,
         CASE WHEN l.holdings IS NULL AND k.holdings IS NOT NULL THEN 'holdings' END,
         CASE WHEN l.branches IS NULL AND k.branches IS NOT NULL THEN 'branches' END,
         CASE WHEN l.spending IS NULL AND k.spending IS NOT NULL THEN 'spending' END
       ], lambda m: m IS NOT NULL)) AS restored
FROM latest l JOIN known k ON k.area_code = l.area_code AND k.year = l.year
