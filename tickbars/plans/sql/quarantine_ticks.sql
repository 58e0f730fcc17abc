WITH rounded AS (
  SELECT seq, run_id, symbol, ts, bid AS raw_bid, ask AS raw_ask,
         CASE WHEN isfinite(bid) THEN TRY_CAST(CAST(bid AS VARCHAR) AS DECIMAL(18,8)) END AS bid, CASE WHEN isfinite(ask) THEN TRY_CAST(CAST(ask AS VARCHAR) AS DECIMAL(18,8)) END AS ask, received_at
  FROM quotes
)
SELECT seq, run_id, symbol, ts, raw_bid AS bid, raw_ask AS ask, violations FROM (
  SELECT *, list_filter([
    CASE WHEN symbol IS NULL THEN 'missing_symbol' END,
    CASE WHEN ts IS NULL THEN 'missing_ts' END,
    CASE WHEN bid IS NULL THEN 'missing_bid' END,
    CASE WHEN ask IS NULL THEN 'missing_ask' END,
    CASE WHEN bid <= 0 THEN 'bid_not_positive' END,
    CASE WHEN ask <= 0 THEN 'ask_not_positive' END,
    CASE WHEN ask < bid THEN 'ask_below_bid' END], lambda x: x IS NOT NULL) AS violations FROM rounded
) WHERE len(violations) > 0
