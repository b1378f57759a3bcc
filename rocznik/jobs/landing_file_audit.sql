-- Rows, units, years and odd values per run and catalogued variable.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
),
grid AS (SELECT r.run_id, c.variable_id FROM (SELECT DISTINCT run_id FROM observations) r CROSS JOIN cat c),
agg AS (
  SELECT run_id, variable_id, count(*) AS rows, count(DISTINCT unit_id) AS units,
         min(CAST(year AS SMALLINT)) AS min_year, max(CAST(year AS SMALLINT)) AS max_year,
         count(*) FILTER (WHERE regexp_full_match(value, '[0-9]+\.0+')) AS float_counts,
         count(*) FILTER (WHERE value IS NULL OR NOT regexp_matches(value, '[0-9]')) AS unreadable,
         min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM observations GROUP BY run_id, variable_id
)
SELECT g.run_id, g.variable_id, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows, CAST(coalesce(a.units, 0) AS BIGINT) AS units,
       a.min_year, a.max_year, CAST(coalesce(a.float_counts, 0) AS BIGINT) AS float_counts,
       CAST(coalesce(a.unreadable, 0) AS BIGINT) AS unreadable, a.first_fetch, a.last_fetch
FROM grid g LEFT JOIN agg a ON a.run_id = g.run_id AND a.variable_id = g.variable_id
