WITH conformed AS (
  SELECT seq, run_id, symbol, ts, CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
badc AS (SELECT symbol, count(*) AS bad_tick_count FROM conformed WHERE coalesce(bid <= 0 OR ask <= 0 OR ask < bid, false) GROUP BY symbol)
SELECT * FROM badc
