-- Change of each fact measure against the previous year.
WITH
long AS (
  SELECT area_code, year, 'population' AS measure, CAST(population AS DECIMAL(20,2)) AS v FROM stored_fact WHERE population IS NOT NULL
  UNION ALL
  SELECT area_code, year, 'readers' AS measure, CAST(readers AS DECIMAL(20,2)) AS v FROM stored_fact WHERE readers IS NOT NULL
  UNION ALL
  SELECT area_code, year, 'loans' AS measure, CAST(loans AS DECIMAL(20,2)) AS v FROM stored_fact WHERE loans IS NOT NULL
  UNION ALL
  SELECT area_code, year, 'holdings' AS measure, CAST(holdings AS DECIMAL(20,2)) AS v FROM stored_fact WHERE holdings IS NOT NULL
  UNION ALL
  SELECT area_code, year, 'branches' AS measure, CAST(branches AS DECIMAL(20,2)) AS v FROM stored_fact WHERE branches IS NOT NULL
  UNION ALL
  SELECT area_code, year, 'spending' AS measure, CAST(spending AS DECIMAL(20,2)) AS v FROM stored_fact WHERE spending IS NOT NULL
)
SELECT a.area_code, a.year, a.measure, a.v AS value, b.v AS prev_value,
       CAST(a.v - b.v AS DECIMAL(21,2)) AS change,
       CASE WHEN b.v <> 0 THEN 100.0 * CAST(a.v - b.v AS DOUBLE) / CAST(b.v AS DOUBLE) END AS pct_change
FROM long a JOIN long b ON b.area_code = a.area_code AND b.measure = a.measure AND b.year = a.year - 1
