WITH s AS (
  SELECT symbol, lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS row_count
  FROM quotes WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT normalized, symbol AS spelling, row_count FROM s
WHERE normalized IN (SELECT normalized FROM s GROUP BY normalized HAVING count(*) >= 2)
