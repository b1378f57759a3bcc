-- Yearly readership rate per municipality type and for the country.
WITH
counted AS (
  SELECT area_code, year, substr(area_code, 1, 2) AS province, readers, population,
         CASE substr(area_code, 7, 1) WHEN '1' THEN 'urban' WHEN '2' THEN 'rural' ELSE 'urban-rural' END AS mtype,
         1000.0 * CAST(readers AS DOUBLE) / CAST(population AS DOUBLE) AS rate
  FROM stored_fact
  WHERE substr(area_code, 7, 1) IN ('1', '2', '3') AND readers IS NOT NULL AND population > 0
),
series AS (
  SELECT mtype AS grp, year, CAST(count(*) AS BIGINT) AS units,
         1000.0 * CAST(sum(readers) AS DOUBLE) / CAST(sum(population) AS DOUBLE) AS rate
  FROM counted GROUP BY mtype, year
  UNION ALL
  SELECT 'country', year, CAST(count(*) AS BIGINT),
         1000.0 * CAST(sum(readers) AS DOUBLE) / CAST(sum(population) AS DOUBLE)
  FROM counted GROUP BY year
)
SELECT grp, year, units, rate FROM series
