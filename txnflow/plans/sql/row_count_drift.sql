WITH c AS (SELECT _ingestion_date AS load_date, count(*) AS rows FROM raw_transactions GROUP BY 1),
m AS (SELECT *, avg(rows) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_mean FROM c)
SELECT load_date, rows, prior_mean, (rows - prior_mean) / prior_mean AS drift,
       coalesce(abs((rows - prior_mean) / prior_mean) > 0.2, false) AS is_drift
FROM m
