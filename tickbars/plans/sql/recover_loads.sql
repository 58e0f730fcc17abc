WITH ledger AS (
  SELECT run_id, max(version) AS version, arg_max(status, version) AS status FROM feed_runs GROUP BY run_id
), pending AS (
  SELECT * FROM ledger WHERE status IN ('failed', 'running')
), rounded AS (
  SELECT seq, run_id, symbol, ts, run_id IN (SELECT run_id FROM pending) AS again,
         CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid,
         CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask
  FROM quotes
), valid AS (
  SELECT * FROM rounded
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid
), inserted AS (
  SELECT run_id, count(*) AS n
  FROM (SELECT arg_min(run_id, seq) AS run_id FROM valid
        GROUP BY symbol, ts, bid, ask HAVING bool_and(again))
  GROUP BY run_id
), received AS (
  SELECT run_id, count(*) AS n FROM rounded GROUP BY run_id
), minutes AS (
  SELECT run_id, count(DISTINCT (symbol, date_trunc('minute', ts))) AS n FROM valid GROUP BY run_id
)
SELECT p.run_id, p.status AS previous_status, p.version + 1 AS version, 'completed' AS status,
       coalesce(r.n, 0) AS rows_received, coalesce(i.n, 0) AS rows_inserted,
       coalesce(r.n, 0) - coalesce(i.n, 0) AS rows_rejected, coalesce(m.n, 0) AS bars_rebuilt
FROM pending p
LEFT JOIN received r USING (run_id)
LEFT JOIN inserted i USING (run_id)
LEFT JOIN minutes m USING (run_id)
