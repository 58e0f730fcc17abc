WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY version DESC) AS rn
                 FROM feed_runs) WHERE rn = 1
)
SELECT * EXCLUDE (rn) FROM cur
