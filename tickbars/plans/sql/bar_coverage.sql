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
),
b1 AS (
  SELECT symbol, to_timestamp(((epoch_us(ts) - ((epoch_us(ts) % 60000000) + 60000000) % 60000000)) / 1000000) AS bucket_ts,
         arg_min(mid, (ts, seq)) AS open, max(mid) AS high, min(mid) AS low,
         arg_max(mid, (ts, seq)) AS close, CAST(count(*) AS INTEGER) AS tick_count,
         CAST(CAST((sign(sum(CAST(CAST(spread AS DECIMAL(38,8)) * 100000000 AS BIGINT))) * ((2 * abs(sum(CAST(CAST(spread AS DECIMAL(38,8)) * 100000000 AS BIGINT))) + count(*)) // (2 * count(*)))) AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS avg_spread,
         max(run_id) AS run_id
  FROM stored GROUP BY 1, 2
)
SELECT symbol, CAST(make_timestamp((epoch_us(bucket_ts) - ((epoch_us(bucket_ts) % 86400000000) + 86400000000) % 86400000000)) AS DATE) AS day, min(bucket_ts) AS first_bar_ts,
       max(bucket_ts) AS last_bar_ts, count(*) AS minutes_with_bars,
       CAST((epoch_us(max(bucket_ts)) - epoch_us(min(bucket_ts))) // 60000000 + 1 AS BIGINT) AS span_minutes,
       count(*) / ((epoch_us(max(bucket_ts)) - epoch_us(min(bucket_ts))) // 60000000 + 1) AS coverage
FROM b1 GROUP BY 1, 2
