WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY version DESC) AS rn
                 FROM feed_runs) WHERE rn = 1
)
SELECT run_id, len(violations) = 0 AS is_valid, violations FROM (
  SELECT run_id, list_filter([
    CASE WHEN status IS NULL OR status NOT IN ('running', 'completed', 'failed') THEN 'status' END,
    CASE WHEN rows_received < 0 THEN 'rows_received' END,
    CASE WHEN rows_inserted < 0 THEN 'rows_inserted' END,
    CASE WHEN rows_rejected < 0 THEN 'rows_rejected' END,
    CASE WHEN finished_at < started_at THEN 'finished_at' END], lambda x: x IS NOT NULL) AS violations
  FROM cur)
