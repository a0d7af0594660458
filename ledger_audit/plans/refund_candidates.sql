-- Invoices with a refund-due line and the tax amounts recorded for their lines.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id, field ORDER BY entered_at DESC, entry_id DESC) AS r
    FROM review_entries
  ) WHERE r = 1
),
rows AS (
  SELECT row_id,
         max(lower(regexp_replace(value, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'))) FILTER (WHERE field = 'tax_status') AS status,
         CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'combined_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'combined_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS combined,
         CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'state_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'state_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS state
  FROM cur GROUP BY row_id
),
links AS (SELECT DISTINCT invoice_no, row_id FROM review_entries WHERE invoice_no IS NOT NULL),
per AS (
  SELECT invoice_no, bool_or(coalesce(status = 'refund_due', false)) AS refund,
         CAST(sum(combined) AS DECIMAL(28,2)) AS combined_tax, CAST(sum(state) AS DECIMAL(28,2)) AS state_tax,
         CAST(count(DISTINCT row_id) AS BIGINT) AS lines
  FROM links JOIN rows USING (row_id) GROUP BY invoice_no
),
periods AS (SELECT invoice_no, max(period) AS period FROM review_entries WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT invoice_no, period, lines, combined_tax, state_tax FROM per JOIN periods USING (invoice_no) WHERE refund
