SELECT md5(concat_ws('-',
          coalesce(CAST(step AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
          coalesce(type, '_dbt_utils_surrogate_key_null_'),
          coalesce(CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
          coalesce(nameorig, '_dbt_utils_surrogate_key_null_'),
          coalesce(namedest, '_dbt_utils_surrogate_key_null_'))) AS transaction_id,
       row(step, type, amount, nameorig, oldbalanceorg, newbalanceorig, namedest, oldbalancedest,
           newbalancedest, isfraud, isflaggedfraud) AS version,
       isfraud, _raw_ingestion_timestamp
FROM raw_transactions
