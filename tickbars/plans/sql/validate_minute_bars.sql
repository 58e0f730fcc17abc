SELECT * FROM (
  SELECT symbol, bucket_ts, created_at, list_filter([
    CASE WHEN open IS NULL THEN 'missing_open' END,
    CASE WHEN high IS NULL THEN 'missing_high' END,
    CASE WHEN low IS NULL THEN 'missing_low' END,
    CASE WHEN close IS NULL THEN 'missing_close' END,
    CASE WHEN tick_count IS NULL THEN 'missing_tick_count' END,
    CASE WHEN run_id IS NULL THEN 'missing_run_id' END,
    CASE WHEN open <= 0 THEN 'open_not_positive' END,
    CASE WHEN high <= 0 THEN 'high_not_positive' END,
    CASE WHEN low <= 0 THEN 'low_not_positive' END,
    CASE WHEN close <= 0 THEN 'close_not_positive' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN NOT (open BETWEEN low AND high) THEN 'open_outside_range' END,
    CASE WHEN NOT (close BETWEEN low AND high) THEN 'close_outside_range' END,
    CASE WHEN tick_count <= 0 THEN 'tick_count_not_positive' END], lambda x: x IS NOT NULL) AS violations FROM minute_bars
) WHERE len(violations) > 0
