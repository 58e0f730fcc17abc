WITH failed AS (
  SELECT run_id FROM feed_runs GROUP BY run_id HAVING arg_max(status, version) = 'failed'
), rounded AS (
  SELECT seq, run_id, symbol, ts, run_id IN (SELECT run_id FROM failed) AS withdrawn,
         CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid,
         CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask
  FROM quotes
), valid AS (
  SELECT * FROM rounded
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid
), ticks AS (
  SELECT 'before' AS state, symbol, ts, bid, ask, min(seq) AS seq, arg_min(run_id, seq) AS run_id
  FROM valid GROUP BY ALL
  UNION ALL
  SELECT 'after', symbol, ts, bid, ask, min(seq), arg_min(run_id, seq)
  FROM valid WHERE NOT withdrawn GROUP BY ALL
), bars AS (
  SELECT state, symbol, date_trunc('minute', ts) AS bucket_ts,
         arg_min(mid, (ts, seq)) AS open, max(mid) AS high, min(mid) AS low, arg_max(mid, (ts, seq)) AS close,
         CAST(count(*) AS INTEGER) AS tick_count,
         CAST(((2 * sum(spread) + count(*)) // (2 * count(*))) * 0.00000001 AS DECIMAL(18,8)) AS avg_spread,
         max(run_id) AS run_id
  FROM (SELECT *, CAST((bid + ask) * 0.5 AS DECIMAL(18,8)) AS mid,
               CAST((ask - bid) * 100000000 AS BIGINT) AS spread FROM ticks)
  GROUP BY ALL
), before AS (
  SELECT * EXCLUDE (state) FROM bars WHERE state = 'before'
), after AS (
  SELECT * EXCLUDE (state) FROM bars WHERE state = 'after'
)
SELECT b.symbol, b.bucket_ts, CASE WHEN a.symbol IS NULL THEN 'deleted' ELSE 'updated' END AS action,
       a.open, a.high, a.low, a.close, a.tick_count, a.avg_spread, a.run_id
FROM before b LEFT JOIN after a USING (symbol, bucket_ts)
WHERE (a.open, a.high, a.low, a.close, a.tick_count, a.avg_spread, a.run_id)
   IS DISTINCT FROM (b.open, b.high, b.low, b.close, b.tick_count, b.avg_spread, b.run_id)
