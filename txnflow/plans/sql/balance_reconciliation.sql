WITH m AS (SELECT * FROM ({staged}) WHERE NOT is_fraud AND NOT is_flagged_fraud),
e AS (
  SELECT account_origin AS account_id, 'debit' AS entry_role, account_destination AS counterparty, -transaction_amount AS amount,
         orig_balance_before AS before, orig_balance_after AS balance_after, -orig_balance_delta AS change, time_step, transaction_id
  FROM m WHERE account_origin IS NOT NULL
  UNION ALL
  SELECT account_destination, 'credit', account_origin, transaction_amount,
         dest_balance_before, dest_balance_after, dest_balance_delta, time_step, transaction_id
  FROM m WHERE account_destination IS NOT NULL
),
o AS (
  SELECT account_id, before AS opening_balance
  FROM e QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY time_step NULLS FIRST, transaction_id, entry_role DESC) = 1
),
s AS (SELECT account_id, coalesce(sum(change), 0) AS movement_total FROM e GROUP BY account_id)
SELECT account_id, current_balance, opening_balance, movement_total,
       current_balance - opening_balance - movement_total AS drift,
       abs(current_balance - opening_balance - movement_total) > 0.01 AS is_drifting
FROM s JOIN o USING (account_id) JOIN (
WITH m AS (
  SELECT *, CASE WHEN _ingestion_date BETWEEN DATE '2020-01-01' AND DATE '2029-12-28'
                 THEN CAST(strftime(_ingestion_date, '%Y%m%d') AS INTEGER) END AS date_key
  FROM ({staged}) WHERE NOT is_fraud AND NOT is_flagged_fraud
),
legs AS (
  SELECT account_origin AS account_id, true AS is_debit, transaction_amount AS amount,
         orig_balance_after AS bal, date_key, time_step, _kitchen_ingestion_timestamp AS k, transaction_id
  FROM m WHERE account_origin IS NOT NULL
  UNION ALL
  SELECT account_destination, false, transaction_amount, dest_balance_after, date_key, time_step,
         _kitchen_ingestion_timestamp, transaction_id
  FROM m WHERE account_destination IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, is_debit
      ORDER BY time_step DESC NULLS LAST, k DESC NULLS LAST, transaction_id DESC NULLS LAST) AS rn
  FROM legs
),
s AS (
  SELECT account_id,
         coalesce(sum(amount) FILTER (WHERE is_debit), 0) AS total_debited,
         coalesce(sum(amount) FILTER (WHERE NOT is_debit), 0) AS total_credited,
         count(*) FILTER (WHERE is_debit) AS dc,
         count(*) FILTER (WHERE NOT is_debit) AS cc,
         max(date_key) FILTER (WHERE is_debit) AS dd,
         max(date_key) FILTER (WHERE NOT is_debit) AS cd,
         max(bal) FILTER (WHERE is_debit AND rn = 1) AS db,
         max(bal) FILTER (WHERE NOT is_debit AND rn = 1) AS cb
  FROM ranked GROUP BY account_id
)
SELECT account_id,
       CAST(CASE WHEN dd IS NULL THEN cb WHEN cd IS NULL OR dd >= cd THEN db ELSE cb END AS DECIMAL(18,2)) AS current_balance,
       CAST(total_debited AS DECIMAL(28,2)) AS total_debited,
       CAST(total_credited AS DECIMAL(28,2)) AS total_credited,
       CAST(total_credited - total_debited AS DECIMAL(29,2)) AS net_flow,
       dc AS debit_transaction_count, cc AS credit_transaction_count, dc + cc AS total_transaction_count,
       coalesce(greatest(dd, cd), 0) AS last_movement_date_key,
       TIMESTAMPTZ '2025-04-02 00:00:00+00' AS _updated_timestamp
FROM s
) USING (account_id)
