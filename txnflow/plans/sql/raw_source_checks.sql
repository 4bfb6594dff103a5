SELECT 'not_null' AS check_name, c AS column_name, n AS failures, 'error' AS severity,
       CASE WHEN n > 0 THEN 'fail' ELSE 'pass' END AS status
FROM (
  SELECT 'step' AS c, count(*) FILTER (WHERE step IS NULL) AS n FROM raw_transactions
  UNION ALL SELECT 'type', count(*) FILTER (WHERE type IS NULL) FROM raw_transactions
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM raw_transactions
  UNION ALL SELECT 'nameorig', count(*) FILTER (WHERE nameorig IS NULL) FROM raw_transactions
  UNION ALL SELECT 'namedest', count(*) FILTER (WHERE namedest IS NULL) FROM raw_transactions
)
UNION ALL
SELECT 'expression', 'amount', count(*) FILTER (WHERE amount < 0), 'error',
       CASE WHEN count(*) FILTER (WHERE amount < 0) > 0 THEN 'fail' ELSE 'pass' END
FROM raw_transactions
