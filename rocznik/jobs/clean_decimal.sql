-- Decimal measures read as numbers with two places.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
)
SELECT o.run_id, o.variable_id, o.unit_id, o.year, o.value, CAST(CASE WHEN regexp_full_match(regexp_replace(replace(o.value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(o.value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DECIMAL(38,2)) END AS DECIMAL(18,2)) AS number, (CASE WHEN regexp_full_match(regexp_replace(replace(o.value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(o.value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DECIMAL(38,2)) END) IS NOT NULL AS readable FROM observations o JOIN cat c ON c.variable_id = o.variable_id AND c.value_kind = 'decimal'
