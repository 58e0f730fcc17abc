WITH d AS (
  SELECT run_id, seq, min(epoch_us(received_at) - epoch_us(ts)) AS us FROM quotes WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT run_id, count(*) AS rows,
       CAST(CAST(min(us) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS min_delay_seconds,
       CAST(CAST(max(us) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS max_delay_seconds,
       count(*) FILTER (WHERE us > 60000000) AS late_rows, count(*) FILTER (WHERE us < 0) AS early_rows
FROM d GROUP BY run_id
