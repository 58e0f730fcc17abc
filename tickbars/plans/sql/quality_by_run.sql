WITH rounded AS (
  SELECT seq, run_id, symbol, ts, bid AS raw_bid, ask AS raw_ask,
         CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY version DESC) AS rn
                 FROM feed_runs) WHERE rn = 1
)
, per AS (
  SELECT DISTINCT ON (run_id, seq) * FROM rounded
), base AS (
  SELECT run_id, count(*) AS rows,
         count(*) FILTER (WHERE NOT coalesce(symbol IS NOT NULL AND ts IS NOT NULL AND bid IS NOT NULL
           AND ask IS NOT NULL AND bid > 0 AND ask > 0 AND ask >= bid, false)) AS invalid,
         count(*) FILTER (WHERE raw_bid IS NULL OR NOT isfinite(raw_bid) OR raw_ask IS NULL OR NOT isfinite(raw_ask)) AS missing_price,
         count(*) FILTER (WHERE coalesce(bid <= 0 OR ask <= 0 OR ask < bid, false)) AS bad,
         count(*) - count(DISTINCT seq) AS repeated_rows, min(ts) AS min_ts, max(ts) AS max_ts
  FROM rounded GROUP BY run_id
)
SELECT b.run_id, c.source_name, rows, invalid, missing_price, bad, repeated_rows, min_ts, max_ts
FROM base b LEFT JOIN cur c ON b.run_id = c.run_id
