SELECT transaction_id, orig_balance_before, orig_balance_after, orig_balance_delta,
       CAST(orig_balance_delta - (orig_balance_before - orig_balance_after) AS DECIMAL(20,2)) AS difference
FROM ({staged}) WHERE abs(orig_balance_delta - (orig_balance_before - orig_balance_after)) > 0.01
