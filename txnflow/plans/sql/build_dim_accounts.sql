WITH s AS ({staged}),
legs AS (
  SELECT account_origin AS account_id, _raw_ingestion_timestamp AS ts FROM s
  UNION ALL
  SELECT account_destination, _raw_ingestion_timestamp FROM s
)
SELECT account_id,
       CASE left(account_id, 1) WHEN 'C' THEN 'customer' WHEN 'M' THEN 'merchant' ELSE 'unknown' END AS account_role,
       CAST(strftime(min(ts) AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS first_seen_date_key,
       CAST(strftime(max(ts) AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS last_seen_date_key,
       CAST(strftime(max(ts) AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) >= 20240402 AS is_active,
       DATE '2025-04-02' AS _inserted_date,
       TIMESTAMPTZ '2025-04-02 00:00:00+00' AS _created_timestamp,
       TIMESTAMPTZ '2025-04-02 00:00:00+00' AS _updated_timestamp
FROM legs WHERE account_id IS NOT NULL
GROUP BY account_id
