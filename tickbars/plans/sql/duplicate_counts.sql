WITH conformed AS (
  SELECT seq, run_id, symbol, ts, CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
dupg AS (
  SELECT symbol, ts, bid, ask, count(*) AS duplicate_count
  FROM conformed GROUP BY symbol, ts, bid, ask HAVING count(*) > 1
),
dupc AS (SELECT symbol, count(*) AS duplicate_identity_groups FROM dupg GROUP BY symbol)
SELECT * FROM dupc
