-- The ten highest readership rates per province and year.
WITH
counted AS (
  SELECT area_code, year, substr(area_code, 1, 2) AS province, readers, population,
         CASE substr(area_code, 7, 1) WHEN '1' THEN 'urban' WHEN '2' THEN 'rural' ELSE 'urban-rural' END AS mtype,
         1000.0 * CAST(readers AS DOUBLE) / CAST(population AS DOUBLE) AS rate
  FROM stored_fact
  WHERE substr(area_code, 7, 1) IN ('1', '2', '3') AND readers IS NOT NULL AND population > 0
)
SELECT province, year, CAST(rank AS INTEGER) AS rank, area_code, rate FROM (
  SELECT province, year, area_code, rate,
         row_number() OVER (PARTITION BY province, year ORDER BY rate DESC, area_code) AS rank
  FROM counted
) WHERE rank <= 10
