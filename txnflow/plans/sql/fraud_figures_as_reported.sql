WITH k AS (
  SELECT *, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS money FROM raw_transactions WHERE step IS NOT NULL
),
known AS (
  SELECT report_date, step, money, isfraud
  FROM (SELECT DISTINCT _ingestion_date AS report_date FROM raw_transactions) JOIN k ON _ingestion_date <= report_date
  QUALIFY row_number() OVER (
      PARTITION BY report_date, step, type, money, nameorig, namedest
      ORDER BY _raw_ingestion_timestamp DESC,
               CAST(CAST(oldbalanceorg AS VARCHAR) AS DECIMAL(18,2)) DESC NULLS LAST,
               CAST(CAST(newbalanceorig AS VARCHAR) AS DECIMAL(18,2)) DESC NULLS LAST,
               CAST(CAST(oldbalancedest AS VARCHAR) AS DECIMAL(18,2)) DESC NULLS LAST,
               CAST(CAST(newbalancedest AS VARCHAR) AS DECIMAL(18,2)) DESC NULLS LAST,
               CAST(isfraud AS BOOLEAN) DESC NULLS LAST) = 1
)
SELECT report_date, CAST(TIMESTAMP '2025-03-01 00:00:00' + to_hours(step - 1) AS DATE) AS event_day,
       count(*) AS transactions, count(*) FILTER (WHERE isfraud <> 0) AS fraud_transactions,
       coalesce(sum(money) FILTER (WHERE isfraud <> 0), 0) AS fraud_value
FROM known GROUP BY ALL
