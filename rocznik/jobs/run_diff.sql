-- Keys added, removed or changed between the two latest runs.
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
),
runs AS (SELECT max(run_id) AS new_run, min(run_id) AS old_run FROM (SELECT DISTINCT run_id FROM observations ORDER BY run_id DESC LIMIT 2)),
o AS (SELECT k.* FROM kr k, runs r WHERE k.run_id = r.old_run),
n AS (SELECT k.* FROM kr k, runs r WHERE k.run_id = r.new_run)
SELECT * FROM (
  SELECT coalesce(n.variable_id, o.variable_id) AS variable_id, coalesce(n.unit_id, o.unit_id) AS unit_id,
         coalesce(n.year, o.year) AS year,
         CASE WHEN o.run_id IS NULL THEN 'added' WHEN n.run_id IS NULL THEN 'removed'
              WHEN o.value IS DISTINCT FROM n.value THEN 'changed' END AS status,
         o.value AS old_value, n.value AS new_value
  FROM o FULL OUTER JOIN n ON n.variable_id = o.variable_id AND n.unit_id = o.unit_id AND n.year = o.year
) WHERE status IS NOT NULL
