-- Register rows with their code built from the parts.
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
)
SELECT woj, pow, gmi, rodz, nazwa, area_code FROM reg_codes
