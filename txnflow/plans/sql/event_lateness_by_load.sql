WITH r AS (
  SELECT _ingestion_date AS load_date,
         (epoch_us(_raw_ingestion_timestamp) - epoch_us(TIMESTAMP '2025-03-01 00:00:00' + to_hours(step))) / 3.6e9 AS lateness
  FROM raw_transactions WHERE step IS NOT NULL
)
SELECT load_date, count(*) AS rows, max(lateness) AS max_lateness_hours,
       count(*) FILTER (WHERE lateness > 30) AS rows_over_30h,
       (count(*) FILTER (WHERE lateness > 30))::DOUBLE / count(*) AS share_over_30h
FROM r GROUP BY 1
