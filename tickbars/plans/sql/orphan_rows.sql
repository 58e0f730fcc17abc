WITH known AS (SELECT DISTINCT run_id FROM feed_runs)
SELECT 'quotes' AS table_name, run_id, count(*) AS row_count FROM quotes WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM known) GROUP BY run_id
UNION ALL
SELECT 'minute_bars' AS table_name, run_id, count(*) AS row_count FROM minute_bars WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM known) GROUP BY run_id
UNION ALL
SELECT 'quarter_bars' AS table_name, run_id, count(*) AS row_count FROM quarter_bars WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM known) GROUP BY run_id
UNION ALL
SELECT 'audit_log' AS table_name, run_id, count(*) AS row_count FROM audit_log WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM known) GROUP BY run_id
