WITH s AS (SELECT *, upper(trim(transaction_type, ' ')) AS code FROM ({staged}))
SELECT t.transaction_id AS transfer_id, c.transaction_id AS cashout_id, t.account_destination AS mule_account,
       t.account_origin AS victim_account, c.account_destination AS cashout_destination,
       t.transaction_amount AS amount, t.time_step AS transfer_step, c.time_step AS cashout_step,
       coalesce(t.is_fraud AND c.is_fraud, false) AS both_fraud
FROM s t JOIN s c
  ON c.account_origin = t.account_destination AND c.transaction_amount = t.transaction_amount
 AND c.time_step - t.time_step IN (0, 1)
WHERE t.code = 'TRANSFER' AND c.code = 'CASH_OUT'
