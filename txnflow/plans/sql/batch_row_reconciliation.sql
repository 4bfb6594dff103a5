WITH c AS (
  SELECT file_path, count(*) FILTER (WHERE line_no > 1 AND trim(regexp_replace(line, '\r$', ''), ' ') <> '') AS actual_rows,
         regexp_extract(file_path, '([^/]*)$', 1) AS base
  FROM landing_lines GROUP BY file_path
)
SELECT file_path, TRY_CAST(split_part(base, '_', 2) AS INTEGER) AS batch_no,
       TRY_CAST(regexp_extract(split_part(base, '_', 3), '^([0-9]+)rows', 1) AS INTEGER) AS declared_rows,
       actual_rows,
       actual_rows - TRY_CAST(regexp_extract(split_part(base, '_', 3), '^([0-9]+)rows', 1) AS INTEGER) AS difference,
       coalesce(actual_rows = TRY_CAST(regexp_extract(split_part(base, '_', 3), '^([0-9]+)rows', 1) AS INTEGER), false) AS matches
FROM c
