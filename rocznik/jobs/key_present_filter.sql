-- Staged anchor rows with a usable code.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
),
latest AS (
  SELECT o.variable_id, max(o.run_id) AS run_id
  FROM observations o JOIN cat c ON c.variable_id = o.variable_id
  GROUP BY o.variable_id
),
staged AS (
  SELECT o.unit_id, o.unit_name, CAST(o.year AS SMALLINT) AS year, o.value,
         CASE WHEN c.is_anchor THEN o.area_code END AS area_code, c.source, c.value_kind
  FROM observations o
  JOIN latest l ON l.variable_id = o.variable_id AND l.run_id = o.run_id
  JOIN cat c ON c.variable_id = o.variable_id
)
SELECT s.unit_id, s.unit_name, s.year, s.value, s.area_code FROM staged s JOIN cat c ON c.source = s.source AND c.is_anchor WHERE s.area_code IS NOT NULL AND s.area_code <> ''
