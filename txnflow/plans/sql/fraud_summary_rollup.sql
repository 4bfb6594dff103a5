WITH r AS (
  SELECT CAST(TIMESTAMP '2025-03-01 00:00:00' + to_hours(time_step - 1) AS DATE) AS event_date,
         upper(trim(transaction_type, ' ')) AS code, transaction_amount, coalesce(is_fraud, false) AS fraud
  FROM ({staged})
)
SELECT CASE GROUPING(event_date, code) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       event_date, code, count(*) AS transactions,
       CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_value,
       count(*) FILTER (WHERE fraud) AS fraud_transactions,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE fraud), 0) AS DECIMAL(28,2)) AS fraud_value,
       (count(*) FILTER (WHERE fraud))::DOUBLE / count(*) AS fraud_rate
FROM r GROUP BY ROLLUP (event_date, code)
