WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY version DESC) AS rn
                 FROM feed_runs) WHERE rn = 1
)
, q AS (SELECT run_id, count(*) AS n FROM quotes GROUP BY run_id)
SELECT coalesce(c.run_id, q.run_id) AS run_id, c.status, c.rows_received AS ledger_received,
       coalesce(q.n, 0) AS quote_rows, coalesce(q.n, 0) - c.rows_received AS difference,
       coalesce(coalesce(q.n, 0) - c.rows_received = 0, false) AS matches
FROM cur c FULL JOIN q ON c.run_id = q.run_id
