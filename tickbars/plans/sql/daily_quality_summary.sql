WITH conformed AS (
  SELECT seq, run_id, symbol, ts, CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
prev AS (
  SELECT symbol, seq, run_id, ts, LAG(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS previous_ts
  FROM conformed
),
gaps AS (
  SELECT symbol, previous_ts, ts AS current_ts, CAST(CAST(epoch_us(ts) - epoch_us(previous_ts) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS gap_seconds
  FROM prev
  WHERE previous_ts IS NOT NULL AND epoch_us(ts) - epoch_us(previous_ts) > 60000000
)
, st AS (
  SELECT symbol, CAST(make_timestamp((epoch_us(ts) - ((epoch_us(ts) % 86400000000) + 86400000000) % 86400000000)) AS DATE) AS day, count(*) AS tick_count, min(ts) AS first_tick_ts,
         max(ts) AS last_tick_ts, min(bid) AS min_bid, max(ask) AS max_ask,
         CAST(sum(ask - bid) AS DOUBLE) / count(ask - bid) AS avg_spread,
         count(*) FILTER (WHERE coalesce(bid <= 0 OR ask <= 0 OR ask < bid, false)) AS bad_tick_count
  FROM conformed GROUP BY 1, 2
), dg AS (
  SELECT symbol, CAST(make_timestamp((epoch_us(ts) - ((epoch_us(ts) % 86400000000) + 86400000000) % 86400000000)) AS DATE) AS day, count(*) AS n FROM (
    SELECT symbol, ts FROM conformed GROUP BY symbol, ts, bid, ask HAVING count(*) > 1) GROUP BY 1, 2
), gd AS (
  SELECT symbol, CAST(make_timestamp((epoch_us(current_ts) - ((epoch_us(current_ts) % 86400000000) + 86400000000) % 86400000000)) AS DATE) AS day, count(*) AS n, max(gap_seconds) AS mx FROM gaps GROUP BY 1, 2
)
SELECT st.symbol, st.day, tick_count, first_tick_ts, last_tick_ts, min_bid, max_ask, avg_spread,
       coalesce(dg.n, 0) AS duplicate_identity_groups, bad_tick_count,
       coalesce(gd.n, 0) AS gap_count_over_60s, coalesce(gd.mx, CAST(0 AS DECIMAL(18,6))) AS max_gap_seconds
FROM st LEFT JOIN dg ON st.symbol = dg.symbol AND st.day = dg.day
LEFT JOIN gd ON st.symbol = gd.symbol AND st.day = gd.day
