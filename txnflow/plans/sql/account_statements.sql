WITH m AS (SELECT * FROM ({staged}) WHERE NOT is_fraud AND NOT is_flagged_fraud),
e AS (
  SELECT account_origin AS account_id, 'debit' AS entry_role, account_destination AS counterparty, -transaction_amount AS amount,
         orig_balance_before AS before, orig_balance_after AS balance_after, -orig_balance_delta AS change, time_step, transaction_id
  FROM m WHERE account_origin IS NOT NULL
  UNION ALL
  SELECT account_destination, 'credit', account_origin, transaction_amount,
         dest_balance_before, dest_balance_after, dest_balance_delta, time_step, transaction_id
  FROM m WHERE account_destination IS NOT NULL
)
SELECT account_id, row_number() OVER w AS entry_no, transaction_id, entry_role, time_step, counterparty, amount, balance_after,
       coalesce(sum(amount) OVER w, 0) AS running_net
FROM e
WINDOW w AS (PARTITION BY account_id ORDER BY time_step NULLS FIRST, transaction_id, entry_role DESC ROWS UNBOUNDED PRECEDING)
