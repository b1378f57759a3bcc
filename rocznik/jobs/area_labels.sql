-- Names, kinds and province names of the area dimension.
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
prov_rows AS (
  SELECT printf('%02d', CAST(trunc(CAST(trim(woj) AS DOUBLE)) AS BIGINT)) AS province, regexp_replace(nazwa, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS nazwa,
         CAST(try_strptime(stan_na, '%Y-%m-%d') AS DATE) AS stan_na
  FROM registry
  WHERE coalesce(pow, '') = '' AND coalesce(gmi, '') = '' AND coalesce(rodz, '') = ''
    AND isfinite(try_cast(trim(woj) AS DOUBLE))
),
prov AS (
  SELECT province, nazwa AS province_name FROM (
    SELECT *, row_number() OVER (PARTITION BY province ORDER BY stan_na DESC NULLS LAST, nazwa) AS rn FROM prov_rows
  ) WHERE rn = 1
),
labels AS (
  SELECT a.area_code, l.nazwa, substr(a.area_code, 7, 1) AS kind, CASE substr(a.area_code, 7, 1) WHEN '1' THEN 'urban' WHEN '2' THEN 'rural' WHEN '3' THEN 'urban-rural' WHEN '4' THEN 'town' WHEN '5' THEN 'rural area' END AS kind_label,
         substr(a.area_code, 1, 2) AS province, p.province_name, l.area_code IS NOT NULL AS registered
  FROM (SELECT DISTINCT area_code FROM stored_area) a
  LEFT JOIN reg_latest l ON l.area_code = a.area_code
  LEFT JOIN prov p ON p.province = substr(a.area_code, 1, 2)
)
SELECT * FROM labels
