-- Codes reached by two or more unit ids.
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
),
new_pairs AS (
  SELECT s.unit_id, min(s.area_code) AS area_code
  FROM staged s JOIN cat c ON c.source = s.source AND c.is_anchor
  WHERE s.area_code IS NOT NULL AND s.area_code <> ''
  GROUP BY s.unit_id
),
unit_map AS (
  SELECT unit_id, area_code FROM stored_unit_map
  UNION ALL
  SELECT n.unit_id, n.area_code FROM new_pairs n
  WHERE NOT EXISTS (SELECT 1 FROM stored_unit_map m WHERE m.unit_id = n.unit_id)
),
backfilled AS (
  SELECT s.unit_id, s.unit_name, s.year, s.value, coalesce(s.area_code, m.area_code) AS area_code,
         s.source, s.value_kind
  FROM staged s LEFT JOIN unit_map m ON m.unit_id = s.unit_id
)
SELECT area_code, CAST(count(DISTINCT unit_id) AS BIGINT) AS units, list_sort(list(DISTINCT unit_id)) AS unit_ids, CAST(count(*) AS BIGINT) AS rows FROM backfilled WHERE area_code IS NOT NULL AND area_code <> '' GROUP BY area_code HAVING count(DISTINCT unit_id) >= 2
