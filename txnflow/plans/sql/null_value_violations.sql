SELECT c.column_name, r.*
FROM raw_transactions r,
     (VALUES ('step'), ('type'), ('amount'), ('nameorig'), ('namedest')) c(column_name)
WHERE (c.column_name = 'step' AND r.step IS NULL) OR (c.column_name = 'type' AND r.type IS NULL)
   OR (c.column_name = 'amount' AND r.amount IS NULL) OR (c.column_name = 'nameorig' AND r.nameorig IS NULL)
   OR (c.column_name = 'namedest' AND r.namedest IS NULL)
