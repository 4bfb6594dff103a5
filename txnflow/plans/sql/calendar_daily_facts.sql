WITH d AS (SELECT CAST(range AS DATE) AS date_day FROM range(DATE '2020-01-01', DATE '2029-12-29', INTERVAL 1 DAY)),
f AS (
  SELECT _ingestion_date AS date_day,
         count(*) FILTER (WHERE NOT is_fraud AND NOT is_flagged_fraud) AS movements,
         sum(transaction_amount) FILTER (WHERE NOT is_fraud AND NOT is_flagged_fraud) AS movement_value,
         count(*) FILTER (WHERE is_fraud OR is_flagged_fraud) AS fraud_events,
         sum(transaction_amount) FILTER (WHERE is_fraud OR is_flagged_fraud) AS fraud_event_value
  FROM ({staged}) GROUP BY 1
)
SELECT CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_key, date_day, year(date_day) AS year, quarter(date_day) AS quarter,
       month(date_day) AS month, strftime(date_day, '%b') AS month_name, day(date_day) AS day_of_month, dayofweek(date_day) AS day_of_week,
       strftime(date_day, '%a') AS day_name, weekofyear(date_day) AS week_of_year, dayofweek(date_day) IN (0, 6) AS is_weekend,
       coalesce(movements, 0) AS movements, coalesce(movement_value, 0) AS movement_value,
       coalesce(fraud_events, 0) AS fraud_events, coalesce(fraud_event_value, 0) AS fraud_event_value
FROM d LEFT JOIN f USING (date_day)
