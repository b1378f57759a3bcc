-- What each load staged, dropped, quarantined, skipped and published when all landed runs are loaded in order.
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
runs AS (
  SELECT DISTINCT run_id FROM observations
),
keys AS (
  SELECT area_code, year, min(run_id) AS since FROM batch
  WHERE (area_code, year) NOT IN (SELECT (area_code, year) FROM stored_fact) GROUP BY area_code, year
)
SELECT CAST(row_number() OVER (ORDER BY r.run_id) AS INTEGER) AS load_no, r.run_id,
       (SELECT count(*) FROM backfilled b WHERE b.run_id = r.run_id) AS staged_rows,
       (SELECT count(*) FROM backfilled b WHERE b.run_id = r.run_id) - (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id) AS dropped_rows,
       (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id AND k.num IS NULL) AS quarantined_rows,
       (SELECT count(*) FROM batch b WHERE b.run_id = r.run_id) AS batch_rows,
       (SELECT count(*) FROM stored_fact) + (SELECT count(*) FROM keys k WHERE k.since <= r.run_id) AS fact_rows,
       list_sort(coalesce((SELECT list(c.source) FROM measure_catalog c
                           WHERE c.source NOT IN (SELECT s.source FROM staged s WHERE s.run_id = r.run_id)), [])) AS skipped
FROM runs r
