WITH s AS (SELECT *, upper(trim(transaction_type, ' ')) AS code FROM ({staged})),
t AS (SELECT * FROM s WHERE code = 'TRANSFER' AND account_destination IS NOT NULL),
received AS (
  SELECT account_destination AS account_id, count(*) AS transfers_received,
         CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS value_received,
         count(*) FILTER (WHERE is_fraud) AS fraud_transfers_received,
         count(DISTINCT account_origin) AS distinct_senders
  FROM t GROUP BY 1
),
pairs AS (
  SELECT DISTINCT t.account_destination AS account_id, t.transaction_id, t.transaction_amount AS amount
  FROM t JOIN s c ON c.account_origin = t.account_destination AND c.transaction_amount = t.transaction_amount
   AND c.time_step - t.time_step IN (0, 1)
  WHERE c.code = 'CASH_OUT' AND t.transaction_amount IS NOT NULL AND t.time_step IS NOT NULL
),
cashed AS (SELECT account_id, count(*) AS transfers_cashed_out, sum(amount) AS value_cashed_out FROM pairs GROUP BY 1)
SELECT r.account_id, transfers_received, value_received, distinct_senders, fraud_transfers_received,
       coalesce(transfers_cashed_out, 0) AS transfers_cashed_out,
       CAST(coalesce(value_cashed_out, 0) AS DECIMAL(28,2)) AS value_cashed_out,
       CASE WHEN value_received <> 0 THEN CAST(coalesce(value_cashed_out, 0) AS DOUBLE) / CAST(value_received AS DOUBLE) END AS cashed_out_share
FROM received r LEFT JOIN cashed USING (account_id)
