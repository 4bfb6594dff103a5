WITH f AS (
  SELECT object_name, size_bytes, updated_at, regexp_extract(object_name, '([^/]*)$', 1) AS base
  FROM landing_objects
  WHERE starts_with(object_name, 'landing/incoming/momo/') AND NOT ends_with(object_name, '/')
)
SELECT object_name, TRY_CAST(split_part(base, '_', 2) AS INTEGER) AS batch_no,
       TRY_CAST(regexp_extract(split_part(base, '_', 3), '^([0-9]+)rows', 1) AS INTEGER) AS declared_rows,
       size_bytes, updated_at,
       CAST(row_number() OVER (ORDER BY updated_at, object_name) AS INTEGER) AS consume_order
FROM f
