SELECT md5(concat_ws('-',
          coalesce(account_origin, '_dbt_utils_surrogate_key_null_'),
          coalesce(account_destination, '_dbt_utils_surrogate_key_null_'),
          coalesce(transaction_type, '_dbt_utils_surrogate_key_null_'),
          coalesce(CAST(time_step AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
          coalesce(CAST(transaction_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fraud_event_id,
       CASE WHEN _ingestion_date BETWEEN DATE '2020-01-01' AND DATE '2029-12-28'
            THEN CAST(strftime(_ingestion_date, '%Y%m%d') AS INTEGER) END AS date_key,
       account_origin AS origin_account_id,
       account_destination AS destination_account_id,
       upper(trim(transaction_type, ' ')) AS transaction_type_code,
       transaction_id, time_step, transaction_amount,
       orig_balance_before, orig_balance_after, dest_balance_before, dest_balance_after,
       is_fraud, is_flagged_fraud,
       CASE WHEN is_fraud AND is_flagged_fraud THEN 'true_positive'
            WHEN is_fraud AND NOT is_flagged_fraud THEN 'false_negative'
            WHEN NOT is_fraud AND is_flagged_fraud THEN 'false_positive'
            ELSE 'other' END AS fraud_event_type,
       TIMESTAMPTZ '2025-04-02 00:00:00+00' AS _created_timestamp
FROM ({staged})
WHERE coalesce(is_fraud, false) OR coalesce(is_flagged_fraud, false)
