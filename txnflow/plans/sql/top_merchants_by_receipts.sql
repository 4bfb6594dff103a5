WITH per AS (
  SELECT account_destination AS account_id, count(*) AS payments,
         CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS received
  FROM ({staged})
  WHERE upper(trim(transaction_type, ' ')) = 'PAYMENT' AND starts_with(account_destination, 'M')
  GROUP BY 1
)
SELECT rank, account_id, payments, received FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY received DESC, account_id ASC) AS INTEGER) AS rank FROM per
) WHERE rank <= 10
