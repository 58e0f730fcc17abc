WITH quoted AS (
  SELECT 0 AS resent, run_id, symbol, ts, bid, ask FROM quotes
  UNION ALL SELECT 1, run_id, symbol, ts, bid, ask FROM resent_quotes
), valid AS (
  SELECT * FROM (
    SELECT resent, run_id, symbol, ts,
           CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid,
           CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask
    FROM quoted)
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid
), ticks AS (
  SELECT DISTINCT symbol, ts, bid, ask FROM valid WHERE resent = 0
), again AS (
  SELECT DISTINCT run_id, symbol, ts, bid, ask FROM valid WHERE resent = 1
), sizes AS (
  SELECT run_id, count(*) AS valid_identities FROM again GROUP BY run_id
), matches AS (
  SELECT run_id, epoch_us(a.ts) - epoch_us(t.ts) AS shift, count(*) AS matched
  FROM again a JOIN ticks t USING (symbol, bid, ask) GROUP BY ALL
), best AS (
  SELECT run_id, shift, matched FROM matches WHERE shift <> 0
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY matched DESC, abs(shift), shift DESC) = 1
)
SELECT b.run_id, CAST(b.shift * 0.000001 AS DECIMAL(18,6)) AS offset_seconds, valid_identities, b.matched
FROM best b JOIN sizes USING (run_id) LEFT JOIN matches z ON z.run_id = b.run_id AND z.shift = 0
WHERE b.matched >= 10 AND 2 * b.matched >= valid_identities AND b.matched > coalesce(z.matched, 0)
