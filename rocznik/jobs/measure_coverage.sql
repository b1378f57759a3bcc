-- Registered municipalities with a value in the fact, per year and measure.
WITH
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
reg_named AS (
  SELECT area_code, regexp_replace(nazwa, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS nazwa, regexp_replace(nazwa_dod, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS nazwa_dod,
         CAST(try_strptime(stan_na, '%Y-%m-%d') AS DATE) AS stan_na
  FROM reg_codes WHERE length(area_code) = 7
),
reg_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY stan_na DESC NULLS LAST, nazwa, nazwa_dod) AS rn,
         count(*) OVER (PARTITION BY area_code) AS copies
  FROM reg_named
),
reg_latest AS (
  SELECT area_code, substr(area_code, 1, 2) AS province, substr(area_code, 7, 1) AS kind, nazwa, nazwa_dod, stan_na,
         CAST(copies AS BIGINT) AS copies
  FROM reg_ranked WHERE rn = 1
),
latest_register AS (
SELECT * FROM reg_latest
),
municipalities AS (
  SELECT area_code FROM latest_register WHERE kind IN ('1', '2', '3')
),
known AS (
  SELECT f.year, m.measure, f.area_code
  FROM stored_fact f, LATERAL (VALUES
    ('population', f.population IS NOT NULL), ('readers', f.readers IS NOT NULL), ('loans', f.loans IS NOT NULL),
    ('holdings', f.holdings IS NOT NULL), ('branches', f.branches IS NOT NULL), ('spending', f.spending IS NOT NULL)) m(measure, present)
  WHERE m.present AND f.area_code IN (SELECT area_code FROM municipalities)
),
grid AS (
  SELECT year, measure FROM stored_year, (VALUES ('population'), ('readers'), ('loans'), ('holdings'), ('branches'), ('spending')) m(measure)
)
SELECT g.year, g.measure, (SELECT count(*) FROM municipalities) AS registered, count(k.area_code) AS covered,
       count(k.area_code) / nullif(CAST((SELECT count(*) FROM municipalities) AS DOUBLE), 0) AS share
FROM grid g LEFT JOIN known k ON k.year = g.year AND k.measure = g.measure
GROUP BY g.year, g.measure
