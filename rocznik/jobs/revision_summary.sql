-- Keys, new keys, dropped keys and revisions per run and variable.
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
revs AS (
  SELECT * FROM (
    SELECT variable_id, unit_id, year,
           lag(run_id) OVER (PARTITION BY variable_id, unit_id, year ORDER BY run_id) AS prev_run_id, run_id,
           lag(value) OVER (PARTITION BY variable_id, unit_id, year ORDER BY run_id) AS prev_value, value
    FROM kr
  ) WHERE prev_run_id IS NOT NULL AND prev_value IS DISTINCT FROM value
),
vr AS (
  SELECT variable_id, run_id, lag(run_id) OVER (PARTITION BY variable_id ORDER BY run_id) AS prev_run
  FROM (SELECT DISTINCT variable_id, run_id FROM kr)
),
firsts AS (SELECT variable_id, unit_id, year, min(run_id) AS first_run FROM kr GROUP BY ALL)
SELECT vr.run_id, vr.variable_id,
       (SELECT count(*) FROM kr WHERE kr.variable_id = vr.variable_id AND kr.run_id = vr.run_id) AS keys,
       (SELECT count(*) FROM firsts f WHERE f.variable_id = vr.variable_id AND f.first_run = vr.run_id) AS new_keys,
       CASE WHEN vr.prev_run IS NULL THEN 0 ELSE (
         SELECT count(*) FROM kr p WHERE p.variable_id = vr.variable_id AND p.run_id = vr.prev_run
           AND NOT EXISTS (SELECT 1 FROM kr c WHERE c.variable_id = p.variable_id AND c.unit_id = p.unit_id
                           AND c.year = p.year AND c.run_id = vr.run_id)) END AS dropped_keys,
       (SELECT count(*) FROM revs r WHERE r.variable_id = vr.variable_id AND r.run_id = vr.run_id) AS changed
FROM vr
