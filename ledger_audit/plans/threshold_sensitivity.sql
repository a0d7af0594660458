-- Invoices, money and credits kept at each materiality threshold.
WITH groups AS (
  SELECT vendor_name, invoice_no, property, billing_cat, gross_amt, count(*) AS n
  FROM jib_lines GROUP BY ALL
),
totals AS (
  SELECT invoice_no, CAST(coalesce(sum(gross_amt), 0) AS DECIMAL(28,2)) AS invoice_total,
         CAST(sum(n) AS BIGINT) AS line_count, CAST(sum(n - 1) AS BIGINT) AS repeat_lines
  FROM groups WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
k AS (SELECT * FROM totals WHERE NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')),
th AS (SELECT unnest([500, 1000, 2000, 5000, 10000, 50000]) AS threshold)
SELECT CAST(th.threshold AS INTEGER) AS threshold,
       CAST(count(k.invoice_no) AS BIGINT) AS invoices,
       CAST(coalesce(sum(abs(k.invoice_total)), 0) AS DECIMAL(28,2)) AS abs_total,
       CAST(count(k.invoice_no) FILTER (WHERE k.invoice_total < 0) AS BIGINT) AS credits
FROM th LEFT JOIN k ON abs(k.invoice_total) >= th.threshold
GROUP BY th.threshold
