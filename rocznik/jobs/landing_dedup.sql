-- Landed rows without repeats: one row per group equal in all columns but fetched_at.
SELECT run_id, variable_id, unit_id, unit_name, year, value, area_code, min(fetched_at) AS fetched_at,
       CAST(count(*) AS BIGINT) AS copies
FROM observations
GROUP BY run_id, variable_id, unit_id, unit_name, year, value, area_code
