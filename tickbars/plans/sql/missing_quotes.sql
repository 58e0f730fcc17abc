SELECT symbol, count(*) AS row_count,
       count(*) FILTER (WHERE bid IS NULL OR NOT isfinite(bid)) AS missing_bid,
       count(*) FILTER (WHERE ask IS NULL OR NOT isfinite(ask)) AS missing_ask,
       count(*) FILTER (WHERE (bid IS NULL OR NOT isfinite(bid)) AND (ask IS NULL OR NOT isfinite(ask))) AS missing_both
FROM quotes GROUP BY symbol
