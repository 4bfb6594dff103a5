SELECT transaction_id, _raw_ingestion_timestamp AS load_ts, count(*) AS rows, count(DISTINCT version) AS versions
FROM ({keyed_raw}) GROUP BY 1, 2 HAVING count(DISTINCT version) >= 2
