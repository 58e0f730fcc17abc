WITH rounded AS (
  SELECT seq, run_id, symbol, ts, bid AS raw_bid, ask AS raw_ask,
         CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
),
valid AS (
  SELECT * FROM rounded
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
    AND bid > 0 AND ask > 0 AND ask >= bid
),
stored AS (
  SELECT seq AS tick_id, seq, run_id, symbol, ts, bid, ask,
         CAST(CAST((sign((CAST(CAST(bid AS DECIMAL(38,8)) * 100000000 AS BIGINT) + CAST(CAST(ask AS DECIMAL(38,8)) * 100000000 AS BIGINT))) * ((2 * abs((CAST(CAST(bid AS DECIMAL(38,8)) * 100000000 AS BIGINT) + CAST(CAST(ask AS DECIMAL(38,8)) * 100000000 AS BIGINT))) + 2) // (2 * 2))) AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS mid,
         CAST(CAST((CAST(CAST(ask AS DECIMAL(38,8)) * 100000000 AS BIGINT) - CAST(CAST(bid AS DECIMAL(38,8)) * 100000000 AS BIGINT)) AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS spread
  FROM (SELECT symbol, ts, bid, ask, min(seq) AS seq, arg_min(run_id, seq) AS run_id
        FROM valid GROUP BY symbol, ts, bid, ask)
)
, v AS (
  SELECT run_id, count(*) AS received,
         count(*) FILTER (WHERE NOT coalesce(symbol IS NOT NULL AND ts IS NOT NULL AND bid IS NOT NULL
           AND ask IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid, false)) AS invalid
  FROM rounded GROUP BY run_id
), ins AS (SELECT run_id, count(*) AS inserted FROM stored GROUP BY run_id)
SELECT v.run_id, received, coalesce(inserted, 0) AS inserted,
       received - invalid - coalesce(inserted, 0) AS duplicate, invalid,
       received - coalesce(inserted, 0) AS rejected
FROM v LEFT JOIN ins USING (run_id)
