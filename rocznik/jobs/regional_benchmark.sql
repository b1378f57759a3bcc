-- Each municipality's readership rate beside its province's and the country's.
WITH
counted AS (
  SELECT area_code, year, substr(area_code, 1, 2) AS province, readers, population,
         CASE substr(area_code, 7, 1) WHEN '1' THEN 'urban' WHEN '2' THEN 'rural' ELSE 'urban-rural' END AS mtype,
         1000.0 * CAST(readers AS DOUBLE) / CAST(population AS DOUBLE) AS rate
  FROM stored_fact
  WHERE substr(area_code, 7, 1) IN ('1', '2', '3') AND readers IS NOT NULL AND population > 0
),
p AS (
  SELECT province, year, 1000.0 * CAST(sum(readers) AS DOUBLE) / CAST(sum(population) AS DOUBLE) AS province_rate,
         avg(rate) AS province_mean
  FROM counted GROUP BY province, year
),
n AS (
  SELECT year, 1000.0 * CAST(sum(readers) AS DOUBLE) / CAST(sum(population) AS DOUBLE) AS country_rate,
         avg(rate) AS country_mean
  FROM counted GROUP BY year
)
SELECT c.area_code, c.year, c.province, c.rate, p.province_rate, n.country_rate, p.province_mean, n.country_mean,
       c.rate - p.province_rate AS gap_province, c.rate - n.country_rate AS gap_country
FROM counted c JOIN p ON p.province = c.province AND p.year = c.year JOIN n ON n.year = c.year
