WITH conformed AS (
  SELECT seq, run_id, symbol, ts, CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
prev AS (
  SELECT symbol, seq, run_id, ts, LAG(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS previous_ts
  FROM conformed
)
SELECT seq, symbol, ts, previous_ts FROM prev
