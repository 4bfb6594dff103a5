SELECT transaction_id, 'transaction_amount' AS column_name, transaction_amount AS value FROM ({staged}) WHERE transaction_amount < 0
UNION ALL
SELECT transaction_id, 'orig_balance_before', orig_balance_before FROM ({staged}) WHERE orig_balance_before < 0
