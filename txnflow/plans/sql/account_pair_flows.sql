SELECT account_origin AS origin, account_destination AS destination, count(*) AS transactions,
       CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS total_value,
       count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       min(time_step) AS first_step, max(time_step) AS last_step
FROM ({staged}) WHERE account_origin IS NOT NULL AND account_destination IS NOT NULL GROUP BY 1, 2
