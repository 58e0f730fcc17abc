WITH quoted AS (
  SELECT 'backup' AS feed, seq, symbol, ts, bid, ask FROM backup_quotes
), valid AS (
  SELECT feed, min(seq) AS seq, symbol, ts, bid, ask
  FROM (SELECT feed, seq, symbol, ts,
               CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid,
               CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask
        FROM quoted)
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid
  GROUP BY feed, symbol, ts, bid, ask
), active AS (
  SELECT DISTINCT symbol, epoch_us(ts) // 900000000 AS quarter FROM valid
), span AS (
  SELECT symbol, unnest(generate_series(min(quarter), max(quarter))) AS quarter FROM active GROUP BY symbol
), marked AS (
  SELECT s.symbol, s.quarter, a.quarter IS NULL AS empty,
         count(a.quarter) OVER times * 2 < count(*) OVER times AS regular
  FROM span s LEFT JOIN active a USING (symbol, quarter)
  WINDOW times AS (PARTITION BY s.symbol, s.quarter % 96)
), runs AS (
  SELECT *, quarter - row_number() OVER (PARTITION BY symbol, regular ORDER BY quarter) AS run FROM marked WHERE empty
)
SELECT symbol, to_timestamp(min(quarter) * 900) AS start_ts, to_timestamp((max(quarter) + 1) * 900) AS end_ts,
       CASE WHEN regular THEN 'break' ELSE 'interruption' END AS kind
FROM runs GROUP BY symbol, regular, run
