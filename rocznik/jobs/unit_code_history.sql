-- Stretches of years in which a unit had a code, with the runs that list exactly this stretch.
WITH
years AS (
  SELECT DISTINCT run_id, unit_id, area_code, year FROM unit_codes WHERE area_code <> ''
),
edges AS (
  SELECT *, year IS DISTINCT FROM lag(year) OVER w + 1 AS opens FROM years
  WINDOW w AS (PARTITION BY run_id, unit_id, area_code ORDER BY year)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY run_id, unit_id, area_code ORDER BY year) AS stretch FROM edges
),
stretches AS (
  SELECT run_id, unit_id, area_code, min(year) AS first_year, max(year) AS last_year
  FROM numbered GROUP BY run_id, unit_id, area_code, stretch
)
SELECT unit_id, area_code, first_year, last_year, list_sort(list(DISTINCT run_id)) AS runs
FROM stretches GROUP BY ALL
