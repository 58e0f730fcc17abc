WITH conformed AS (
  SELECT seq, run_id, symbol, ts, CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
prev AS (
  SELECT symbol, seq, run_id, ts, LAG(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS previous_ts
  FROM conformed
),
gaps AS (
  SELECT symbol, previous_ts, ts AS current_ts, CAST(CAST(epoch_us(ts) - epoch_us(previous_ts) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS gap_seconds
  FROM prev
  WHERE previous_ts IS NOT NULL AND epoch_us(ts) - epoch_us(previous_ts) > 60000000
),
gstat AS (
  SELECT symbol, count(*) AS gap_count_over_60s, max(gap_seconds) AS max_gap_seconds
  FROM gaps GROUP BY symbol
)
SELECT s.symbol, coalesce(g.gap_count_over_60s, 0) AS gap_count_over_60s,
       coalesce(g.max_gap_seconds, CAST(0 AS DECIMAL(18,6))) AS max_gap_seconds
FROM (SELECT DISTINCT symbol FROM conformed) s LEFT JOIN gstat g USING (symbol)
