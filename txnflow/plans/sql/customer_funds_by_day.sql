WITH s AS (
  SELECT *, CAST(TIMESTAMP '2025-03-01 00:00:00' + to_hours(time_step - 1) AS DATE) AS day
  FROM ({staged}) WHERE time_step IS NOT NULL
),
e AS (
  SELECT day, time_step, transaction_id, 0 AS side, account_origin AS account_id, orig_balance_after AS balance
  FROM s WHERE account_origin IS NOT NULL AND orig_balance_after IS NOT NULL
  UNION ALL
  SELECT day, time_step, transaction_id, 1, account_destination, dest_balance_after
  FROM s WHERE account_destination IS NOT NULL AND dest_balance_after IS NOT NULL
),
closing AS (
  SELECT d.day AS event_day, e.* FROM (SELECT DISTINCT day FROM e) d JOIN e ON e.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, account_id ORDER BY time_step DESC, transaction_id DESC, side DESC) = 1
)
SELECT event_day,
       CASE substr(account_id, 1, 1) WHEN 'C' THEN 'customer' WHEN 'M' THEN 'merchant' ELSE 'unknown' END AS account_role,
       count(*) AS accounts, count(*) FILTER (WHERE day = event_day) AS active_accounts, sum(balance) AS total_balance
FROM closing GROUP BY ALL
