WITH s AS (
  SELECT _ingestion_date AS load_date, transaction_amount AS amount,
         coalesce(is_fraud, false) OR coalesce(is_flagged_fraud, false) AS fraud,
         coalesce(NOT is_fraud AND NOT is_flagged_fraud, false) AS movement
  FROM ({staged})
),
c AS (
  SELECT load_date, count(*) AS staged, count(*) FILTER (WHERE fraud) AS fraud, count(*) FILTER (WHERE movement) AS movement,
         count(*) FILTER (WHERE NOT fraud AND NOT movement) AS neither, sum(amount) FILTER (WHERE NOT fraud AND NOT movement) AS value
  FROM s GROUP BY load_date
)
SELECT load_date, raw_rows, coalesce(staged, 0) AS staged_rows, raw_rows - coalesce(staged, 0) AS superseded_rows,
       coalesce(fraud, 0) AS fraud_event_rows, coalesce(movement, 0) AS movement_rows, coalesce(neither, 0) AS unrouted_rows,
       coalesce(value, 0) AS unrouted_value
FROM (SELECT _ingestion_date AS load_date, count(*) AS raw_rows FROM raw_transactions GROUP BY 1) LEFT JOIN c USING (load_date)
