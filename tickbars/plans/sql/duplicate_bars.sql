SELECT 'minute_bars' AS table_name, symbol, bucket_ts, count(*) AS row_count,
       count(DISTINCT (open, high, low, close, tick_count, avg_spread, run_id)) AS value_versions
FROM minute_bars GROUP BY symbol, bucket_ts HAVING count(*) > 1
UNION ALL
SELECT 'quarter_bars', symbol, bucket_ts, count(*),
       count(DISTINCT (open, high, low, close, source_bar_count, tick_count, avg_spread, run_id))
FROM quarter_bars GROUP BY symbol, bucket_ts HAVING count(*) > 1
