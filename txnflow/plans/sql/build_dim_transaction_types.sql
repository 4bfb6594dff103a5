SELECT md5(code) AS transaction_type_id, code AS transaction_type_code,
       CASE code WHEN 'CASH_IN' THEN 'Cash deposited into account'
                 WHEN 'CASH_OUT' THEN 'Cash withdrawn from account'
                 WHEN 'TRANSFER' THEN 'Transfer between accounts'
                 WHEN 'PAYMENT' THEN 'Merchant payment'
                 WHEN 'DEBIT' THEN 'Direct debit'
                 ELSE 'Unknown transaction type' END AS transaction_type_description,
       code IN ('CASH_IN', 'CASH_OUT') AS is_cash_related,
       true AS is_active,
       DATE '2025-04-02' AS _inserted_date,
       TIMESTAMPTZ '2025-04-02 00:00:00+00' AS _created_timestamp,
       TIMESTAMPTZ '2025-04-02 00:00:00+00' AS _updated_timestamp
FROM (SELECT DISTINCT upper(trim(transaction_type, ' ')) AS code FROM ({staged}) WHERE transaction_type IS NOT NULL)
