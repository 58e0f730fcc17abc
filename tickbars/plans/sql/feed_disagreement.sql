WITH quoted AS (
  SELECT 'main' AS feed, seq, symbol, ts, bid, ask FROM quotes
  UNION ALL SELECT 'backup', seq, symbol, ts, bid, ask FROM backup_quotes
), valid AS (
  SELECT feed, min(seq) AS seq, symbol, ts, bid, ask
  FROM (SELECT feed, seq, symbol, ts,
               CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid,
               CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask
        FROM quoted)
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid
  GROUP BY feed, symbol, ts, bid, ask
), backup AS (
  SELECT symbol, ts, max(seq) AS seq, arg_max(bid, seq) AS bid, arg_max(ask, seq) AS ask
  FROM valid WHERE feed = 'backup' GROUP BY symbol, ts
)
SELECT m.seq, m.symbol, m.ts, m.bid, m.ask, b.seq AS backup_seq, b.ts AS backup_ts, b.bid AS backup_bid, b.ask AS backup_ask
FROM (SELECT * FROM valid WHERE feed = 'main') m ASOF JOIN backup b ON m.symbol = b.symbol AND m.ts >= b.ts
WHERE epoch_us(m.ts) - epoch_us(b.ts) <= 60000000 AND (m.bid > b.ask OR m.ask < b.bid)
