WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY version DESC) AS rn
                 FROM feed_runs) WHERE rn = 1
)
SELECT run_id, source_name, status, started_at, finished_at, rows_received,
       CASE WHEN finished_at IS NOT NULL THEN CAST(CAST(epoch_us(finished_at) - epoch_us(started_at) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS duration_seconds,
       CASE WHEN finished_at IS NOT NULL AND epoch_us(finished_at) > epoch_us(started_at)
            THEN rows_received / (CAST(CAST(epoch_us(finished_at) - epoch_us(started_at) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)))::DOUBLE END AS rows_per_second
FROM cur
WHERE status IN ('running', 'completed', 'failed') AND rows_received >= 0 AND rows_inserted >= 0
  AND rows_rejected >= 0 AND (finished_at IS NULL OR finished_at >= started_at)
