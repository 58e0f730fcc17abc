WITH conformed AS (
  SELECT DISTINCT symbol, ts FROM quotes WHERE symbol IS NOT NULL AND ts IS NOT NULL
), gaps AS (
  SELECT symbol, LAG(ts) OVER (PARTITION BY symbol ORDER BY ts) AS since, ts AS until FROM conformed
  QUALIFY epoch_us(until) - epoch_us(since) > 60000000
), spans AS (
  SELECT symbol, min(ts) AS since, max(ts) AS until FROM conformed GROUP BY symbol
), changes AS (
  SELECT since AS ts, 1 AS present, 0 AS silent FROM spans UNION ALL SELECT until, -1, 0 FROM spans
  UNION ALL SELECT since, 0, 1 FROM gaps UNION ALL SELECT until, 0, -1 FROM gaps
), moments AS (
  SELECT ts, sum(sum(present)) OVER (ORDER BY ts) AS present, sum(sum(silent)) OVER (ORDER BY ts) AS silent,
         LEAD(ts) OVER (ORDER BY ts) AS until
  FROM changes GROUP BY ts
), quiet AS (
  SELECT *, sum(CASE WHEN joined THEN 0 ELSE 1 END) OVER (ORDER BY ts) AS period
  FROM (SELECT *, coalesce(LAG(until) OVER (ORDER BY ts) = ts, false) AS joined FROM moments
        WHERE present > 0 AND silent * 100 >= present * 95)
)
SELECT min(ts) AS start_ts, max(until) AS end_ts,
       CAST((epoch_us(max(until)) - epoch_us(min(ts))) * 0.000001 AS DECIMAL(18,6)) AS duration_seconds,
       CAST(max(silent) AS BIGINT) AS max_silent
FROM quiet GROUP BY period
