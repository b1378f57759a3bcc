-- Measure totals per year for municipalities, provinces and the country (kinds 1-3).
WITH whole AS (
  SELECT *, substr(area_code, 1, 2) AS province FROM stored_fact WHERE substr(area_code, 7, 1) IN ('1', '2', '3')
)
SELECT 'municipality' AS level, area_code AS area, year, CAST(count(*) AS BIGINT) AS units, CAST(sum(population) AS DECIMAL(28,2)) AS population, CAST(sum(readers) AS BIGINT) AS readers, CAST(sum(loans) AS BIGINT) AS loans, CAST(sum(holdings) AS BIGINT) AS holdings, CAST(sum(branches) AS BIGINT) AS branches, CAST(sum(spending) AS DECIMAL(28,2)) AS spending FROM whole GROUP BY area_code, year
UNION ALL
SELECT 'province' AS level, province AS area, year, CAST(count(*) AS BIGINT) AS units, CAST(sum(population) AS DECIMAL(28,2)) AS population, CAST(sum(readers) AS BIGINT) AS readers, CAST(sum(loans) AS BIGINT) AS loans, CAST(sum(holdings) AS BIGINT) AS holdings, CAST(sum(branches) AS BIGINT) AS branches, CAST(sum(spending) AS DECIMAL(28,2)) AS spending FROM whole GROUP BY province, year
UNION ALL
SELECT 'country' AS level, CAST(NULL AS VARCHAR) AS area, year, CAST(count(*) AS BIGINT) AS units, CAST(sum(population) AS DECIMAL(28,2)) AS population, CAST(sum(readers) AS BIGINT) AS readers, CAST(sum(loans) AS BIGINT) AS loans, CAST(sum(holdings) AS BIGINT) AS holdings, CAST(sum(branches) AS BIGINT) AS branches, CAST(sum(spending) AS DECIMAL(28,2)) AS spending FROM whole GROUP BY year
