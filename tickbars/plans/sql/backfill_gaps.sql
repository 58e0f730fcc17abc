WITH quoted AS (
  SELECT 'quotes' AS feed, seq, run_id, symbol, ts, bid, ask FROM quotes
  UNION ALL SELECT 'backup_quotes', seq, run_id, symbol, ts, bid, ask FROM backup_quotes
), valid AS (
  SELECT feed, symbol, ts, bid, ask, min(seq) AS seq, arg_min(run_id, seq) AS run_id
  FROM (SELECT feed, seq, run_id, symbol, ts,
               CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid,
               CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask
        FROM quoted)
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid
  GROUP BY feed, symbol, ts, bid, ask
), priced AS (
  SELECT *, CAST(ts AS DATE) AS day, CAST(CAST(CAST((bid + ask) * 0.5 AS DECIMAL(18,8)) AS DECIMAL(38,8)) * 100000000 AS BIGINT) AS units FROM valid
), medians AS (
  SELECT symbol, day, median(CAST(units AS DOUBLE)) AS middle FROM priced GROUP BY symbol, day
), deviations AS (
  SELECT symbol, day, any_value(middle) AS middle, median(abs(units - middle)) AS usual
  FROM priced JOIN medians USING (symbol, day) GROUP BY symbol, day
), gaps AS (
  SELECT symbol, LAG(ts) OVER (PARTITION BY symbol ORDER BY ts) AS since, ts AS until FROM valid WHERE feed = 'quotes'
  QUALIFY epoch_us(until) - epoch_us(since) > 60000000
), added AS (
  SELECT p.* FROM priced p JOIN deviations USING (symbol, day)
  JOIN gaps g ON g.symbol = p.symbol AND p.ts > g.since AND p.ts < g.until
  WHERE feed = 'backup_quotes' AND NOT abs(units - middle) > 10 * usual
), ticks AS (
  SELECT 'before' AS state, symbol, ts, bid, ask, seq, run_id FROM valid WHERE feed = 'quotes'
  UNION ALL SELECT 'after', symbol, ts, bid, ask, seq, run_id FROM valid WHERE feed = 'quotes'
  UNION ALL SELECT 'after', symbol, ts, bid, ask, seq, run_id FROM added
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
SELECT symbol, bucket_ts,
       CASE WHEN a.tick_count IS NULL THEN 'deleted' WHEN b.tick_count IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       a.open, a.high, a.low, a.close, a.tick_count, a.avg_spread, a.run_id
FROM before b FULL JOIN after a USING (symbol, bucket_ts)
WHERE (a.open, a.high, a.low, a.close, a.tick_count, a.avg_spread, a.run_id)
   IS DISTINCT FROM (b.open, b.high, b.low, b.close, b.tick_count, b.avg_spread, b.run_id)
