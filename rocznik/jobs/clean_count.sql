-- Count measures read by keeping digits.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
)
SELECT o.run_id, o.variable_id, o.unit_id, o.year, o.value, CAST(CASE WHEN regexp_replace(o.value, '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(o.value, '[^0-9]', '', 'g') AS DECIMAL(38,2)) END AS BIGINT) AS number, (CASE WHEN regexp_replace(o.value, '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(o.value, '[^0-9]', '', 'g') AS DECIMAL(38,2)) END) IS NOT NULL AS readable FROM observations o JOIN cat c ON c.variable_id = o.variable_id AND c.value_kind = 'count'
