WITH l AS (SELECT * FROM account_extracts WHERE extract_ts = (SELECT max(extract_ts) FROM account_extracts)),
one AS (
  SELECT account_id, last_seen_date_key, is_active FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY last_seen_date_key DESC NULLS LAST,
                                 is_active DESC NULLS LAST) AS rn FROM l) WHERE rn = 1
)
SELECT account_id, last_seen_date_key, is_active AS stored_is_active,
       coalesce(last_seen_date_key >= 20250315, false) AS is_active_now,
       coalesce(last_seen_date_key >= 20250315, false) <> is_active AS flipped
FROM one
