-- Province, kind and municipality type of each stored fact row.
SELECT area_code, year, substr(area_code, 1, 2) AS province, substr(area_code, 7, 1) AS kind,
       CASE substr(area_code, 7, 1) WHEN '1' THEN 'urban' WHEN '2' THEN 'rural' WHEN '3' THEN 'urban-rural' ELSE 'other' END AS municipality_type
FROM stored_fact
