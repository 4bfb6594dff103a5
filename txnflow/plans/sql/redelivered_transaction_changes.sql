SELECT transaction_id, count(*) AS deliveries, count(DISTINCT _raw_ingestion_timestamp) AS loads,
       count(DISTINCT version) AS versions, min(_raw_ingestion_timestamp) AS first_load_ts,
       max(_raw_ingestion_timestamp) AS last_load_ts,
       count(DISTINCT coalesce(CAST(isfraud AS VARCHAR), 'null')) > 1 AS fraud_changed
FROM ({keyed_raw}) GROUP BY 1 HAVING count(DISTINCT _raw_ingestion_timestamp) >= 2
