SELECT transaction_type, count(*) AS rows FROM ({staged})
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
GROUP BY 1
