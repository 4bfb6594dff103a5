WITH r AS (
  SELECT transaction_id, account_origin AS payer, account_destination AS payee, time_step
  FROM ({staged}) WHERE account_origin IS NOT NULL AND account_destination IS NOT NULL AND time_step IS NOT NULL
)
SELECT r.transaction_id, r.time_step,
       count(*) FILTER (WHERE p.payer = r.payer) AS pair_prior_transactions,
       count(p.transaction_id) AS payee_prior_receipts,
       count(DISTINCT p.payer) AS payee_prior_senders,
       r.time_step - min(p.time_step) AS payee_known_hours
FROM r LEFT JOIN r p ON p.payee = r.payee AND p.time_step < r.time_step
GROUP BY r.transaction_id, r.time_step
