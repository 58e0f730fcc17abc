SELECT 'quotes' AS table_name, count(*) AS row_count FROM quotes
UNION ALL SELECT 'feed_runs' AS table_name, count(*) AS row_count FROM feed_runs
UNION ALL SELECT 'minute_bars' AS table_name, count(*) AS row_count FROM minute_bars
UNION ALL SELECT 'quarter_bars' AS table_name, count(*) AS row_count FROM quarter_bars
UNION ALL SELECT 'audit_log' AS table_name, count(*) AS row_count FROM audit_log
UNION ALL SELECT 'component_log' AS table_name, count(*) AS row_count FROM component_log
