SELECT CAST((time_step - 1) % 24 AS INTEGER) AS hour_of_day, upper(trim(transaction_type, ' ')) AS code,
       count(*) AS transactions, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_value,
       count(*) FILTER (WHERE is_fraud) AS fraud_transactions
FROM ({staged}) WHERE time_step IS NOT NULL GROUP BY 1, 2
