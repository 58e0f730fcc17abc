WITH conformed AS (
  SELECT seq, run_id, symbol, ts, CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
stats AS (
  SELECT symbol, count(*) AS tick_count, min(ts) AS first_tick_ts, max(ts) AS last_tick_ts,
         min(bid) AS min_bid, max(ask) AS max_ask,
         CAST(sum(ask - bid) AS DOUBLE) / count(ask - bid) AS avg_spread
  FROM conformed GROUP BY symbol
)
SELECT * FROM stats
