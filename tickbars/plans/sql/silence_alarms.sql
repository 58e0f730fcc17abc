WITH heard AS (
  SELECT symbol, received_at, max(ts) AS ts FROM quotes
  WHERE symbol IS NOT NULL AND received_at IS NOT NULL
  GROUP BY symbol, received_at
),
walked AS (
  SELECT symbol, received_at,
         lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS next_heard,
         max(ts) OVER (PARTITION BY symbol ORDER BY received_at) AS last_ts,
         (SELECT max(received_at) FROM heard) AS latest
  FROM heard
)
SELECT symbol, received_at AS silent_since, received_at + INTERVAL 60 SECOND AS alarm_at, last_ts
FROM walked
WHERE coalesce(next_heard, latest) > received_at + INTERVAL 60 SECOND
