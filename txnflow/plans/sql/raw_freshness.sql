WITH n AS (SELECT max(_raw_ingestion_timestamp) AS newest_load_ts FROM raw_transactions),
t AS (SELECT * FROM (VALUES (TIMESTAMPTZ '2025-04-02 00:00:00+00'), (TIMESTAMPTZ '2025-04-02 12:00:00+00'),
                            (TIMESTAMPTZ '2025-04-03 12:00:00+00')) v(now)),
a AS (SELECT now, newest_load_ts, (epoch_us(now) - epoch_us(newest_load_ts)) / 3.6e9 AS age_hours FROM t, n)
SELECT now, newest_load_ts, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 25 THEN 'pass'
            WHEN age_hours <= 49 THEN 'warn' ELSE 'error' END AS status
FROM a
