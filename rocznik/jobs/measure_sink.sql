-- Each measure's latest landed rows as written to its dataset.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
),
latest AS (
  SELECT o.variable_id, max(o.run_id) AS run_id
  FROM observations o JOIN cat c ON c.variable_id = o.variable_id
  GROUP BY o.variable_id
)
SELECT c.file_stem, o.unit_id, o.unit_name, o.year, o.value, CASE WHEN c.is_anchor THEN o.area_code END AS area_code
FROM observations o JOIN latest l ON l.variable_id = o.variable_id AND l.run_id = o.run_id
JOIN measure_catalog c ON c.variable_id = o.variable_id
