-- Agreement of the stored fact with the current landing per measure.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
),
latest AS (
  SELECT o.variable_id, max(o.run_id) AS run_id
  FROM observations o JOIN cat c ON c.variable_id = o.variable_id
  GROUP BY o.variable_id
),
staged AS (
  SELECT o.unit_id, o.unit_name, CAST(o.year AS SMALLINT) AS year, o.value,
         CASE WHEN c.is_anchor THEN o.area_code END AS area_code, c.source, c.value_kind
  FROM observations o
  JOIN latest l ON l.variable_id = o.variable_id AND l.run_id = o.run_id
  JOIN cat c ON c.variable_id = o.variable_id
),
new_pairs AS (
  SELECT s.unit_id, min(s.area_code) AS area_code
  FROM staged s JOIN cat c ON c.source = s.source AND c.is_anchor
  WHERE s.area_code IS NOT NULL AND s.area_code <> ''
  GROUP BY s.unit_id
),
unit_map AS (
  SELECT unit_id, area_code FROM stored_unit_map
  UNION ALL
  SELECT n.unit_id, n.area_code FROM new_pairs n
  WHERE NOT EXISTS (SELECT 1 FROM stored_unit_map m WHERE m.unit_id = n.unit_id)
),
backfilled AS (
  SELECT s.unit_id, s.unit_name, s.year, s.value, coalesce(s.area_code, m.area_code) AS area_code,
         s.source, s.value_kind
  FROM staged s LEFT JOIN unit_map m ON m.unit_id = s.unit_id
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
observed AS (
  SELECT DISTINCT area_code FROM backfilled WHERE area_code IS NOT NULL
),
reg_seen AS (
  SELECT DISTINCT r.area_code FROM reg_codes r WHERE r.area_code IN (SELECT area_code FROM observed)
),
dim_area AS (
  SELECT area_code FROM stored_area
  UNION
  SELECT area_code FROM reg_seen
),
kept AS (
  SELECT b.* FROM backfilled b
  WHERE b.area_code <> '' AND b.area_code IN (SELECT area_code FROM dim_area)
),
cleaned AS (
  SELECT area_code, year, source, unit_id, value, CASE WHEN value_kind = 'count' THEN CASE WHEN regexp_replace(value, '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(value, '[^0-9]', '', 'g') AS DECIMAL(38,2)) END ELSE CASE WHEN regexp_full_match(regexp_replace(replace(value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DECIMAL(38,2)) END END AS num
  FROM kept
),
batch AS (
  SELECT k.area_code, k.year,
         CAST(max(CASE WHEN c.fact_column = 'population' THEN k.num END) AS DECIMAL(18,2)) AS population,
         CAST(max(CASE WHEN c.fact_column = 'readers' THEN k.num END) AS BIGINT) AS readers,
         CAST(max(CASE WHEN c.fact_column = 'loans' THEN k.num END) AS BIGINT) AS loans,
         CAST(max(CASE WHEN c.fact_column = 'holdings' THEN k.num END) AS BIGINT) AS holdings,
         CAST(max(CASE WHEN c.fact_column = 'branches' THEN k.num END) AS INTEGER) AS branches,
         CAST(max(CASE WHEN c.fact_column = 'spending' THEN k.num END) AS DECIMAL(18,2)) AS spending
  FROM cleaned k JOIN cat c ON c.source = k.source
  GROUP BY k.area_code, k.year
),
paired AS (
  SELECT f.*, b.population AS b_population, b.readers AS b_readers, b.loans AS b_loans, b.holdings AS b_holdings,
         b.branches AS b_branches, b.spending AS b_spending
  FROM stored_fact f JOIN batch b ON b.area_code = f.area_code AND b.year = f.year
),
per_measure AS (
  SELECT 'population' AS measure, (population IS NOT DISTINCT FROM b_population)::INT AS ok FROM paired UNION ALL
  SELECT 'readers', (readers IS NOT DISTINCT FROM b_readers)::INT FROM paired UNION ALL
  SELECT 'loans', (loans IS NOT DISTINCT FROM b_loans)::INT FROM paired UNION ALL
  SELECT 'holdings', (holdings IS NOT DISTINCT FROM b_holdings)::INT FROM paired UNION ALL
  SELECT 'branches', (branches IS NOT DISTINCT FROM b_branches)::INT FROM paired UNION ALL
  SELECT 'spending', (spending IS NOT DISTINCT FROM b_spending)::INT FROM paired
),
measures AS (SELECT * FROM (VALUES ('population'), ('readers'), ('loans'), ('holdings'), ('branches'), ('spending')) v(measure))
SELECT m.measure, CAST(count(p.ok) AS BIGINT) AS compared, CAST(coalesce(sum(p.ok), 0) AS BIGINT) AS matched,
       CASE WHEN count(p.ok) > 0 THEN CAST(sum(p.ok) AS DOUBLE) / count(p.ok) END AS match_rate
FROM measures m LEFT JOIN per_measure p ON p.measure = m.measure
GROUP BY m.measure
