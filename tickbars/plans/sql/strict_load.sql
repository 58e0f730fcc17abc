WITH checked AS (
  SELECT *, coalesce(symbol IS NOT NULL AND ts IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid, false) AS valid
  FROM (SELECT seq, run_id, symbol, ts,
               CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid,
               CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask
        FROM quotes)
), loads AS (
  SELECT run_id, count(*) AS received, min(seq) FILTER (WHERE NOT valid) AS first_invalid_seq
  FROM checked GROUP BY run_id
), stored AS (
  SELECT arg_min(run_id, seq) AS run_id
  FROM checked JOIN loads USING (run_id)
  WHERE first_invalid_seq IS NULL
  GROUP BY symbol, ts, bid, ask
), inserted AS (
  SELECT run_id, count(*) AS n FROM stored GROUP BY run_id
)
SELECT run_id, CASE WHEN first_invalid_seq IS NULL THEN 'completed' ELSE 'failed' END AS status,
       received AS rows_received, coalesce(n, 0) AS rows_inserted,
       received - coalesce(n, 0) AS rows_rejected, first_invalid_seq
FROM loads LEFT JOIN inserted USING (run_id)
