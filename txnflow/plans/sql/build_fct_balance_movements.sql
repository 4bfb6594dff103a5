SELECT md5(concat_ws('-',
          coalesce(account_origin, '_dbt_utils_surrogate_key_null_'),
          coalesce(account_destination, '_dbt_utils_surrogate_key_null_'),
          coalesce(transaction_type, '_dbt_utils_surrogate_key_null_'),
          coalesce(CAST(time_step AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
          coalesce(CAST(transaction_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS movement_id,
       CASE WHEN _ingestion_date BETWEEN DATE '2020-01-01' AND DATE '2029-12-28'
            THEN CAST(strftime(_ingestion_date, '%Y%m%d') AS INTEGER) END AS date_key,
       account_origin AS origin_account_id,
       account_destination AS destination_account_id,
       transaction_id, transaction_type, time_step, transaction_amount,
       orig_balance_before AS origin_balance_before, orig_balance_after AS origin_balance_after,
       orig_balance_delta AS origin_balance_change,
       dest_balance_before AS destination_balance_before, dest_balance_after AS destination_balance_after,
       dest_balance_delta AS destination_balance_change,
       TIMESTAMPTZ '2025-04-02 00:00:00+00' AS _created_timestamp,
       _kitchen_ingestion_timestamp
FROM ({staged})
WHERE NOT is_fraud AND NOT is_flagged_fraud
