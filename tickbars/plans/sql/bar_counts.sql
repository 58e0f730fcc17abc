WITH a AS (SELECT symbol, count(*) AS n FROM minute_bars GROUP BY symbol),
b AS (SELECT symbol, count(*) AS n FROM quarter_bars GROUP BY symbol)
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.n, 0) AS bars_1m_count,
       coalesce(b.n, 0) AS bars_15m_count
FROM a FULL JOIN b ON a.symbol = b.symbol
