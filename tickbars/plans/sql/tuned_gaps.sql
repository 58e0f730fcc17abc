WITH conformed AS (
  SELECT seq, run_id, symbol, ts, CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
prev AS (
  SELECT symbol, seq, run_id, ts, LAG(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS previous_ts
  FROM conformed
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY version DESC) AS rn
                 FROM feed_runs) WHERE rn = 1
)
, cand AS (
  SELECT p.*, c.source_name, CAST(((epoch_us(p.ts) % 86400000000) // 60000000) AS INTEGER) AS minute_of_day
  FROM prev p LEFT JOIN cur c ON p.run_id = c.run_id
  WHERE p.previous_ts IS NOT NULL
), ranked AS (
  SELECT cand.symbol, cand.previous_ts, cand.ts, cand.seq,
         arg_max(r.threshold_seconds,
                 (r.symbol IS NOT NULL)::INT * 2 + (r.source_name IS NOT NULL)::INT) AS thr
  FROM cand LEFT JOIN gap_rules r
    ON (r.symbol IS NULL OR r.symbol = cand.symbol)
   AND (r.source_name IS NULL OR r.source_name = cand.source_name)
   AND cand.minute_of_day >= r.session_start_minute AND cand.minute_of_day < r.session_end_minute
  GROUP BY 1, 2, 3, 4
)
SELECT symbol, previous_ts, ts AS current_ts,
       CAST(CAST(epoch_us(ts) - epoch_us(previous_ts) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS gap_seconds,
       coalesce(thr, 60.0) AS threshold_seconds
FROM ranked
WHERE epoch_us(ts) - epoch_us(previous_ts) > coalesce(thr, 60.0) * 1000000
