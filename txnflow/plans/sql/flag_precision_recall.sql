WITH r AS (
  SELECT upper(trim(transaction_type, ' ')) AS code, is_fraud AS f, is_flagged_fraud AS g
  FROM ({staged}) WHERE is_fraud IS NOT NULL AND is_flagged_fraud IS NOT NULL
), c AS (
  SELECT CASE WHEN GROUPING(code) = 1 THEN 'ALL' ELSE code END AS code,
         count(*) FILTER (WHERE f AND g) AS tp, count(*) FILTER (WHERE f AND NOT g) AS fn,
         count(*) FILTER (WHERE NOT f AND g) AS fp, count(*) FILTER (WHERE NOT f AND NOT g) AS tn
  FROM r GROUP BY ROLLUP (code)
)
SELECT code, tp, fn, fp, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
