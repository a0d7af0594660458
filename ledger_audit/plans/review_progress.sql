-- Per period: touched invoices, lines, entries and current outcomes.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id, field ORDER BY entered_at DESC, entry_id DESC) AS r
    FROM review_entries
  ) WHERE r = 1
),
st AS (SELECT row_id, lower(regexp_replace(value, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS status FROM cur WHERE field = 'tax_status'),
pl AS (SELECT DISTINCT period, row_id FROM review_entries),
o AS (
  SELECT pl.period,
         CAST(count(*) FILTER (WHERE status = 'refund_due') AS BIGINT) AS refund_due,
         CAST(count(*) FILTER (WHERE status = 'exempt') AS BIGINT) AS exempt,
         CAST(count(*) FILTER (WHERE status = 'correct') AS BIGINT) AS correct
  FROM pl LEFT JOIN st USING (row_id) GROUP BY pl.period
),
t AS (
  SELECT period, CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(count(DISTINCT row_id) AS BIGINT) AS lines,
         CAST(count(*) AS BIGINT) AS entries
  FROM review_entries GROUP BY period
)
SELECT t.period, invoices, lines, entries, refund_due, exempt, correct FROM t JOIN o USING (period)
