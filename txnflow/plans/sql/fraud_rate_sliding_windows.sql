WITH r AS (
  SELECT date_trunc('hour', TIMESTAMP '2025-03-01 00:00:00' + to_hours(time_step - 1)) AS h, is_fraud
  FROM ({staged}) WHERE time_step IS NOT NULL
), w AS (
  SELECT h - to_hours(k) AS ws, is_fraud FROM r, range(0, 6) t(k)
)
SELECT ws AS window_start, ws + INTERVAL 6 HOUR AS window_end, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM w GROUP BY ws
