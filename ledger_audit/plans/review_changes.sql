-- Entries replacing a different earlier value of the same line and field.
WITH r AS (
  SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS n
  FROM review_entries WINDOW w AS (PARTITION BY row_id, field ORDER BY entered_at, entry_id)
)
SELECT entry_id, row_id, field, old_value, value AS new_value, reviewer AS changed_by, entered_at AS changed_at
FROM r WHERE n > 1 AND old_value IS DISTINCT FROM value
