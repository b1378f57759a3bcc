-- Run, rows and units each catalogued source stages.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
),
latest AS (
  SELECT o.variable_id, max(o.run_id) AS run_id
  FROM observations o JOIN cat c ON c.variable_id = o.variable_id
  GROUP BY o.variable_id
)
SELECT c.variable_id, c.source, l.run_id,
       CAST(count(o.unit_id) AS BIGINT) AS staged_rows, CAST(count(DISTINCT o.unit_id) AS BIGINT) AS units,
       CASE WHEN count(o.unit_id) > 0 THEN 'loaded' ELSE 'skipped' END AS status
FROM cat c LEFT JOIN latest l ON l.variable_id = c.variable_id
LEFT JOIN observations o ON o.variable_id = l.variable_id AND o.run_id = l.run_id
GROUP BY c.variable_id, c.source, l.run_id
