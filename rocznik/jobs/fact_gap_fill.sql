-- Every measure for each year from its first to its last known one; gaps lie on the line between their neighbours.
WITH
known AS (
  SELECT area_code, measure, year, CAST(value AS DOUBLE) AS value FROM (
    UNPIVOT (SELECT area_code, year, CAST(population AS DOUBLE) AS population, CAST(readers AS DOUBLE) AS readers,
                    CAST(loans AS DOUBLE) AS loans, CAST(holdings AS DOUBLE) AS holdings,
                    CAST(branches AS DOUBLE) AS branches, CAST(spending AS DOUBLE) AS spending FROM stored_fact)
    ON population, readers, loans, holdings, branches, spending INTO NAME measure VALUE value)
),
years AS (
  SELECT area_code, measure, unnest(range(min(year), max(year) + 1)) AS year FROM known GROUP BY area_code, measure
),
near AS (
  SELECT y.area_code, y.measure, y.year,
         max(k.year) FILTER (WHERE k.year <= y.year) AS y0, arg_max(k.value, k.year) FILTER (WHERE k.year <= y.year) AS v0,
         min(k.year) FILTER (WHERE k.year >= y.year) AS y1, arg_min(k.value, k.year) FILTER (WHERE k.year >= y.year) AS v1
  FROM years y JOIN known k ON k.area_code = y.area_code AND k.measure = y.measure
  GROUP BY ALL
)
SELECT area_code, measure, CAST(year AS SMALLINT) AS year,
       CASE WHEN y0 = y1 THEN v0 ELSE v0 + (v1 - v0) * (year - y0) / (y1 - y0) END AS value, y0 <> y1 AS estimated
FROM near
