-- Trend lines extended to 2030.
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
fit AS (
  SELECT grp, CAST(count(*) AS BIGINT) AS points, CAST(min(year) AS SMALLINT) AS first_year,
         CAST(max(year) AS SMALLINT) AS last_year,
         CASE WHEN count(DISTINCT year) >= 2 THEN regr_slope(rate, CAST(year AS DOUBLE)) END AS slope,
         CASE WHEN count(DISTINCT year) >= 2 THEN regr_intercept(rate, CAST(year AS DOUBLE)) END AS intercept
  FROM series WHERE rate IS NOT NULL GROUP BY grp
)
SELECT grp, CAST(y AS SMALLINT) AS year, intercept + slope * y AS forecast FROM (
  SELECT grp, slope, intercept, unnest(generate_series(CAST(last_year AS INTEGER) + 1, 2030)) AS y
  FROM fit WHERE slope IS NOT NULL AND last_year < 2030
)
