-- The twenty unit ids with the most landed rows.
SELECT CAST(rank AS INTEGER) AS rank, unit_id, rows, share, names FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, unit_id) AS rank, unit_id, rows,
         CAST(rows AS DOUBLE) / (SELECT count(*) FROM observations) AS share, names
  FROM (SELECT unit_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT unit_name) AS BIGINT) AS names
        FROM observations GROUP BY unit_id)
) WHERE rank <= 20
