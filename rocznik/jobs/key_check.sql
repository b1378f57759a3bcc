-- Key violations of the stored warehouse tables: repeated keys, NULL keys, codes not of 7 characters.
SELECT 'stored_unit_map' AS table_name, 'duplicate' AS problem, unit_id AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM stored_unit_map WHERE unit_id IS NOT NULL GROUP BY unit_id HAVING count(*) > 1
UNION ALL
SELECT 'stored_unit_map', 'null', NULL, CAST(count(*) AS BIGINT) FROM stored_unit_map WHERE unit_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stored_area', 'duplicate', area_code, CAST(count(*) AS BIGINT) FROM stored_area WHERE area_code IS NOT NULL GROUP BY area_code HAVING count(*) > 1
UNION ALL
SELECT 'stored_area', 'null', NULL, CAST(count(*) AS BIGINT) FROM stored_area WHERE area_code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stored_area', 'length', area_code, CAST(count(*) AS BIGINT) FROM stored_area WHERE length(area_code) <> 7 GROUP BY area_code
UNION ALL
SELECT 'stored_year', 'duplicate', CAST(year AS VARCHAR), CAST(count(*) AS BIGINT) FROM stored_year WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1
UNION ALL
SELECT 'stored_year', 'null', NULL, CAST(count(*) AS BIGINT) FROM stored_year WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stored_fact', 'duplicate', area_code || '|' || CAST(year AS VARCHAR), CAST(count(*) AS BIGINT) FROM stored_fact
WHERE area_code IS NOT NULL AND year IS NOT NULL GROUP BY area_code, year HAVING count(*) > 1
UNION ALL
SELECT 'stored_fact', 'null', NULL, CAST(count(*) AS BIGINT) FROM stored_fact WHERE area_code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stored_fact', 'null', NULL, CAST(count(*) AS BIGINT) FROM stored_fact WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'stored_fact', 'length', area_code, CAST(count(*) AS BIGINT) FROM stored_fact WHERE length(area_code) <> 7 GROUP BY area_code
