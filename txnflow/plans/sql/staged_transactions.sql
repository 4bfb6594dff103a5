-- Staging rows: keyed, typed, latest delivery per transaction_id (clock 2025-04-02 00:00 UTC).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY _raw_ingestion_timestamp DESC, account_origin DESC NULLS LAST,
               account_destination DESC NULLS LAST, time_step DESC NULLS LAST,
               transaction_type DESC NULLS LAST, transaction_amount DESC NULLS LAST,
               orig_balance_before DESC NULLS LAST, orig_balance_after DESC NULLS LAST,
               orig_balance_delta DESC NULLS LAST, dest_balance_before DESC NULLS LAST,
               dest_balance_after DESC NULLS LAST, dest_balance_delta DESC NULLS LAST,
               is_fraud DESC NULLS LAST, is_flagged_fraud DESC NULLS LAST,
               _ingestion_date DESC NULLS LAST) AS rn
  FROM (
    SELECT
      md5(concat_ws('-',
          coalesce(CAST(step AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
          coalesce(type, '_dbt_utils_surrogate_key_null_'),
          coalesce(CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
          coalesce(nameorig, '_dbt_utils_surrogate_key_null_'),
          coalesce(namedest, '_dbt_utils_surrogate_key_null_'))) AS transaction_id,
      nameorig AS account_origin,
      namedest AS account_destination,
      step AS time_step,
      type AS transaction_type,
      CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS transaction_amount,
      CAST(CAST(oldbalanceorg AS VARCHAR) AS DECIMAL(18,2)) AS orig_balance_before,
      CAST(CAST(newbalanceorig AS VARCHAR) AS DECIMAL(18,2)) AS orig_balance_after,
      CAST(CAST(CAST(oldbalanceorg AS VARCHAR) AS DECIMAL(18,2))
           - CAST(CAST(newbalanceorig AS VARCHAR) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS orig_balance_delta,
      CAST(CAST(oldbalancedest AS VARCHAR) AS DECIMAL(18,2)) AS dest_balance_before,
      CAST(CAST(newbalancedest AS VARCHAR) AS DECIMAL(18,2)) AS dest_balance_after,
      CAST(CAST(CAST(newbalancedest AS VARCHAR) AS DECIMAL(18,2))
           - CAST(CAST(oldbalancedest AS VARCHAR) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS dest_balance_delta,
      CAST(isfraud AS BOOLEAN) AS is_fraud,
      CAST(isflaggedfraud AS BOOLEAN) AS is_flagged_fraud,
      _ingestion_date,
      _raw_ingestion_timestamp,
      TIMESTAMPTZ '2025-04-02 00:00:00+00' AS _kitchen_ingestion_timestamp
    FROM raw_transactions
  )
)
WHERE rn = 1
