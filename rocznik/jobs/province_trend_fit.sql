-- Readership line of each province, as a whole and per municipality type, with its value in 2030.
WITH
counted AS (
  SELECT substr(area_code, 1, 2) AS province, year, readers, population,
         CASE substr(area_code, 7, 1) WHEN '1' THEN 'urban' WHEN '2' THEN 'rural' ELSE 'urban-rural' END AS mtype
  FROM stored_fact
  WHERE substr(area_code, 7, 1) IN ('1', '2', '3') AND readers IS NOT NULL AND population > 0
),
series AS (
  SELECT province, grp, year, 1000.0 * CAST(sum(readers) AS DOUBLE) / CAST(sum(population) AS DOUBLE) AS rate
  FROM (SELECT *, mtype AS grp FROM counted UNION ALL SELECT *, 'all' FROM counted)
  GROUP BY province, grp, year
),
lines AS (
  SELECT province, grp, count(*) AS points, min(year) AS first_year, max(year) AS last_year,
         CASE WHEN count(*) > 1 THEN regr_slope(rate, year) END AS slope,
         CASE WHEN count(*) > 1 THEN regr_intercept(rate, year) END AS intercept
  FROM series GROUP BY province, grp
)
SELECT *, intercept + slope * 2030 AS forecast FROM lines
