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
, ord AS (SELECT run_id, min(seq) AS first_seq FROM quotes GROUP BY run_id),
t AS (
  SELECT symbol, (epoch_us(ts) - ((epoch_us(ts) % 60000000) + 60000000) % 60000000) AS m, run_id, count(*) AS n FROM stored GROUP BY 1, 2, 3
), r AS (
  SELECT t.*, o.first_seq, row_number() OVER (PARTITION BY symbol, m ORDER BY o.first_seq) = 1 AS ins
  FROM t JOIN ord o USING (run_id)
), agg AS (
  SELECT run_id, sum(n) AS ticks_inserted, count(*) FILTER (WHERE ins) AS bars_inserted,
         count(*) FILTER (WHERE NOT ins) AS bars_updated FROM r GROUP BY run_id
)
SELECT o.run_id, o.first_seq, CAST(coalesce(ticks_inserted, 0) AS BIGINT) AS ticks_inserted,
       coalesce(bars_inserted, 0) AS bars_inserted, coalesce(bars_updated, 0) AS bars_updated
FROM ord o LEFT JOIN agg USING (run_id)
