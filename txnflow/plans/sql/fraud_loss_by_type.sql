SELECT upper(trim(transaction_type, ' ')) AS transaction_type_code,
       count(*) AS fraud_count,
       CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS fraud_value
FROM ({staged})
WHERE is_fraud
GROUP BY 1
