-- Forecast error by years ahead; every cut's line is fitted anew on the points up to it.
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
),
cuts AS (
  SELECT c.grp, c.year AS cut, regr_slope(p.rate, p.year) AS slope, regr_intercept(p.rate, p.year) AS intercept
  FROM series c JOIN series p ON p.grp = c.grp AND p.year <= c.year
  GROUP BY c.grp, c.year HAVING count(*) >= 10
),
errors AS (
  SELECT c.grp, CAST(p.year - c.cut AS INTEGER) AS horizon, c.intercept + c.slope * p.year - p.rate AS error
  FROM cuts c JOIN series p ON p.grp = c.grp AND p.year > c.cut
)
SELECT grp, horizon, count(*) AS predictions, sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
FROM errors GROUP BY grp, horizon
