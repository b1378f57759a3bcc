-- Sums per comparable area and year; codes are joined over the units of the latest unit list.
WITH RECURSIVE
carried AS (
  SELECT DISTINCT unit_id, area_code FROM unit_codes
  WHERE area_code <> '' AND run_id = (SELECT max(run_id) FROM unit_codes)
),
links AS (
  SELECT DISTINCT a.area_code AS a, b.area_code AS b FROM carried a JOIN carried b ON a.unit_id = b.unit_id
),
reached(code, other) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.code, l.b FROM reached r JOIN links l ON l.a = r.other
),
areas AS (
  SELECT code, min(other) AS area FROM reached GROUP BY code
)
SELECT coalesce(a.area, f.area_code) AS area, f.year, count(*) AS codes,
       CAST(sum(population) AS DECIMAL(28,2)) AS population, CAST(sum(readers) AS BIGINT) AS readers,
       CAST(sum(loans) AS BIGINT) AS loans, CAST(sum(holdings) AS BIGINT) AS holdings,
       CAST(sum(branches) AS BIGINT) AS branches, CAST(sum(spending) AS DECIMAL(28,2)) AS spending
FROM stored_fact f LEFT JOIN areas a ON a.code = f.area_code
WHERE substr(f.area_code, 7, 1) IN ('1', '2', '3')
GROUP BY ALL
