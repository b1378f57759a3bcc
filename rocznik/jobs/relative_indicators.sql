-- Readers per 1,000 residents and loans per resident of each fact row.
SELECT area_code, year,
       CASE WHEN readers IS NOT NULL AND population > 0 THEN 1000.0 * CAST(readers AS DOUBLE) / CAST(population AS DOUBLE) END AS readers_per_1000,
       CASE WHEN loans IS NOT NULL AND population > 0 THEN CAST(loans AS DOUBLE) / CAST(population AS DOUBLE) END AS loans_per_resident
FROM stored_fact
