WITH rounded AS (
  SELECT seq, run_id, symbol, ts, bid AS raw_bid, ask AS raw_ask,
         CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
)
SELECT seq, run_id, symbol, ts, bid, ask,
       CAST(CAST((sign((CAST(CAST(bid AS DECIMAL(38,8)) * 100000000 AS BIGINT) + CAST(CAST(ask AS DECIMAL(38,8)) * 100000000 AS BIGINT))) * ((2 * abs((CAST(CAST(bid AS DECIMAL(38,8)) * 100000000 AS BIGINT) + CAST(CAST(ask AS DECIMAL(38,8)) * 100000000 AS BIGINT))) + 2) // (2 * 2))) AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS mid,
       CAST(CAST((CAST(CAST(ask AS DECIMAL(38,8)) * 100000000 AS BIGINT) - CAST(CAST(bid AS DECIMAL(38,8)) * 100000000 AS BIGINT)) AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS spread, received_at
FROM rounded
