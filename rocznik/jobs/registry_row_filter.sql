-- Register rows with a numeric province and kind.
WITH
reg_ok AS (
  SELECT * FROM registry
  WHERE trim(woj) <> '' AND trim(rodz) <> ''
    AND isfinite(try_cast(trim(woj) AS DOUBLE)) AND isfinite(try_cast(trim(rodz) AS DOUBLE))
)
SELECT woj, pow, gmi, rodz, nazwa, nazwa_dod, stan_na FROM reg_ok
