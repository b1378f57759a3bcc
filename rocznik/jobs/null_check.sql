-- Missing values of each fact measure per year.
SELECT year, measure, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE v IS NULL) AS DOUBLE) / count(*) AS null_share
FROM (
  SELECT year, 'population' AS measure, population::VARCHAR AS v FROM stored_fact UNION ALL
  SELECT year, 'readers', readers::VARCHAR FROM stored_fact UNION ALL
  SELECT year, 'loans', loans::VARCHAR FROM stored_fact UNION ALL
  SELECT year, 'holdings', holdings::VARCHAR FROM stored_fact UNION ALL
  SELECT year, 'branches', branches::VARCHAR FROM stored_fact UNION ALL
  SELECT year, 'spending', spending::VARCHAR FROM stored_fact
) t
GROUP BY year, measure
