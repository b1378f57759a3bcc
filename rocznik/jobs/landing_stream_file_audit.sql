-- Rows, units, unreadable values and fetch times per run and catalogued variable seen.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
)
SELECT o.run_id, o.variable_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT o.unit_id) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE o.value IS NULL OR NOT regexp_matches(o.value, '[0-9]')) AS BIGINT) AS unreadable,
       min(o.fetched_at) AS first_fetch, max(o.fetched_at) AS last_fetch
FROM observations o JOIN cat c ON c.variable_id = o.variable_id
GROUP BY o.run_id, o.variable_id
