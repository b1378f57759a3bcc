-- Stored fact rows whose code or year is missing from its dimension.
SELECT area_code, year, 'area' AS missing FROM stored_fact WHERE area_code NOT IN (SELECT area_code FROM stored_area)
UNION ALL
SELECT area_code, year, 'year' AS missing FROM stored_fact WHERE year NOT IN (SELECT year FROM stored_year)
