WITH conformed AS (
  SELECT seq, run_id, symbol, ts, CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
dupg AS (
  SELECT symbol, ts, bid, ask, count(*) AS duplicate_count
  FROM conformed GROUP BY symbol, ts, bid, ask HAVING count(*) > 1
),
dupc AS (SELECT symbol, count(*) AS duplicate_identity_groups FROM dupg GROUP BY symbol),
badc AS (SELECT symbol, count(*) AS bad_tick_count FROM conformed WHERE coalesce(bid <= 0 OR ask <= 0 OR ask < bid, false) GROUP BY symbol),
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
),
gate AS (
  SELECT s.symbol, coalesce(d.duplicate_identity_groups, 0) AS duplicate_identity_groups,
         coalesce(b.bad_tick_count, 0) AS bad_tick_count,
         coalesce(g.gap_count_over_60s, 0) AS gap_count_over_60s,
         coalesce(l.limit_id, dl.limit_id) AS limit_id,
         coalesce(coalesce(d.duplicate_identity_groups, 0) <= coalesce(l.max_duplicate_groups, dl.max_duplicate_groups)
          AND coalesce(b.bad_tick_count, 0) <= coalesce(l.max_bad_ticks, dl.max_bad_ticks)
          AND coalesce(g.gap_count_over_60s, 0) <= coalesce(l.max_gaps, dl.max_gaps), false) AS passed
  FROM (SELECT DISTINCT symbol FROM conformed) s
  LEFT JOIN dupc d USING (symbol)
  LEFT JOIN badc b USING (symbol)
  LEFT JOIN gstat g USING (symbol)
  LEFT JOIN quality_limits l ON l.symbol = s.symbol
  LEFT JOIN (SELECT * FROM quality_limits WHERE symbol IS NULL) dl ON true
),
rounded AS (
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
SELECT symbol, bucket_ts, open, high, low, close, tick_count, avg_spread, run_id FROM b1 WHERE symbol IN (SELECT symbol FROM gate WHERE passed)
