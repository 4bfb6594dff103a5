WITH f AS (SELECT * FROM ({staged}) WHERE is_fraud),
legs AS (
  SELECT 'origin' AS role, account_origin AS account_id, transaction_amount AS amount FROM f
  UNION ALL
  SELECT 'destination', account_destination, transaction_amount FROM f
), per AS (
  SELECT role, account_id, count(*) AS fraud_count,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS fraud_value
  FROM legs WHERE account_id IS NOT NULL GROUP BY role, account_id
)
SELECT role, rank, account_id, fraud_count, fraud_value FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY role ORDER BY fraud_value DESC, account_id ASC) AS INTEGER) AS rank
  FROM per
) WHERE rank <= 20
