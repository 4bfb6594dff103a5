WITH r AS (
  SELECT account_origin AS account_id, orig_balance_before AS b,
         lag(orig_balance_after) OVER w AS prev_after, row_number() OVER w AS rn
  FROM ({staged}) WHERE account_origin IS NOT NULL AND time_step IS NOT NULL
  WINDOW w AS (PARTITION BY account_origin ORDER BY time_step, transaction_id)
)
SELECT account_id, count(*) AS debits,
       count(*) FILTER (WHERE rn > 1 AND b IS NOT NULL AND prev_after IS NOT NULL AND b <> prev_after) AS breaks,
       (count(*) FILTER (WHERE rn > 1 AND b IS NOT NULL AND prev_after IS NOT NULL AND b <> prev_after))::DOUBLE / count(*) AS break_rate
FROM r GROUP BY account_id
