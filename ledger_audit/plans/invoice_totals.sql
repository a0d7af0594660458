-- Deduplicated total of every invoice number.
WITH groups AS (
  SELECT vendor_name, invoice_no, property, billing_cat, gross_amt, count(*) AS n
  FROM jib_lines GROUP BY ALL
),
totals AS (
  SELECT invoice_no, CAST(coalesce(sum(gross_amt), 0) AS DECIMAL(28,2)) AS invoice_total,
         CAST(sum(n) AS BIGINT) AS line_count, CAST(sum(n - 1) AS BIGINT) AS repeat_lines
  FROM groups WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
SELECT invoice_no, invoice_total, line_count, repeat_lines, abs(invoice_total) >= 2000 AS material FROM totals
