WITH s AS ({staged}),
c AS (
  SELECT 'not_null' AS check_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS failures FROM s
  UNION ALL SELECT 'not_null', 'account_origin', count(*) FILTER (WHERE account_origin IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'account_destination', count(*) FILTER (WHERE account_destination IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'time_step', count(*) FILTER (WHERE time_step IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'transaction_amount', count(*) FILTER (WHERE transaction_amount IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM s
  UNION ALL SELECT 'unique', 'transaction_id', count(*) FROM (SELECT transaction_id FROM s WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values', 'transaction_type', count(*) FILTER (WHERE transaction_type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')) FROM s
  UNION ALL SELECT 'non_negative', 'transaction_amount', count(*) FILTER (WHERE transaction_amount < 0) FROM s
  UNION ALL SELECT 'non_negative', 'orig_balance_before', count(*) FILTER (WHERE orig_balance_before < 0) FROM s
  UNION ALL SELECT 'flag_consistency', 'is_flagged_fraud', count(*) FILTER (WHERE is_flagged_fraud AND NOT is_fraud) FROM s
  UNION ALL SELECT 'balance_delta', 'orig_balance_delta', count(*) FILTER (WHERE abs(orig_balance_delta - (orig_balance_before - orig_balance_after)) > 0.01) FROM s
)
SELECT check_name, column_name, failures, 'error' AS severity, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM c
