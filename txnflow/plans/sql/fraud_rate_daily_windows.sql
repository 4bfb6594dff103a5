WITH r AS (
  SELECT date_trunc('day', TIMESTAMP '2025-03-01 00:00:00' + to_hours(time_step - 1)) AS ws, is_fraud
  FROM ({staged}) WHERE time_step IS NOT NULL
)
SELECT ws AS window_start, ws + INTERVAL 1 DAY AS window_end, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM r GROUP BY ws
