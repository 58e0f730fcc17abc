WITH quoted AS (
  SELECT 'quotes' AS feed, seq, symbol, ts, bid, ask FROM quotes
  UNION ALL SELECT 'backup_quotes', seq, symbol, ts, bid, ask FROM backup_quotes
), rounded AS (
  SELECT feed, seq, symbol, ts,
         CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid,
         CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask
  FROM quoted
), ticks AS (
  SELECT feed, min(seq) AS seq, symbol, ts, CAST(ts AS DATE) AS day, CAST((bid + ask) * 0.5 AS DECIMAL(18,8)) AS mid,
         CAST(CAST(CAST((bid + ask) * 0.5 AS DECIMAL(18,8)) AS DECIMAL(38,8)) * 100000000 AS BIGINT) AS units
  FROM rounded
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid
  GROUP BY feed, symbol, ts, bid, ask
), medians AS (
  SELECT symbol, day, median(CAST(units AS DOUBLE)) AS middle FROM ticks GROUP BY symbol, day
), deviations AS (
  SELECT symbol, day, any_value(middle) AS middle, median(abs(units - middle)) AS usual
  FROM ticks JOIN medians USING (symbol, day) GROUP BY symbol, day
)
SELECT feed, seq, symbol, ts, mid, middle / 100000000 AS day_median, usual / 100000000 AS day_deviation
FROM ticks JOIN deviations USING (symbol, day)
WHERE abs(units - middle) > 10 * usual
