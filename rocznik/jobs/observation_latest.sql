-- Latest landed value of every key across runs.
WITH
cat AS (
  SELECT variable_id, source, fact_column, value_kind, is_anchor FROM measure_catalog
),
cobs AS (
  SELECT o.run_id, o.variable_id, o.unit_id, CAST(o.year AS SMALLINT) AS year, o.value,
         CASE WHEN c.value_kind = 'count' THEN CASE WHEN regexp_replace(o.value, '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(o.value, '[^0-9]', '', 'g') AS DECIMAL(38,2)) END ELSE CASE WHEN regexp_full_match(regexp_replace(replace(o.value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(o.value, ',', '.'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DECIMAL(38,2)) END END AS number
  FROM observations o JOIN cat c ON c.variable_id = o.variable_id
),
kr AS (
  SELECT variable_id, unit_id, year, run_id, max(number) AS value FROM cobs GROUP BY variable_id, unit_id, year, run_id
)
SELECT variable_id, unit_id, year, run_id, CAST(value AS DECIMAL(38,2)) AS value FROM kr
QUALIFY row_number() OVER (PARTITION BY variable_id, unit_id, year ORDER BY run_id DESC) = 1
