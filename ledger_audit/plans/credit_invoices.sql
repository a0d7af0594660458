-- Material credit invoices with their first date and smallest vendor code.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
), groups AS (
  SELECT vendor_name, invoice_no, property, billing_cat, gross_amt, count(*) AS n
  FROM jib_lines GROUP BY ALL
),
totals AS (
  SELECT invoice_no, CAST(coalesce(sum(gross_amt), 0) AS DECIMAL(28,2)) AS invoice_total,
         CAST(sum(n) AS BIGINT) AS line_count, CAST(sum(n - 1) AS BIGINT) AS repeat_lines
  FROM groups WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
attrs AS (SELECT invoice_no, min(inv_ts) AS first_ts, min(vendor_code) AS vendor_code FROM parsed GROUP BY invoice_no)
SELECT t.invoice_no, t.invoice_total, a.first_ts, a.vendor_code
FROM totals t JOIN attrs a USING (invoice_no)
WHERE t.invoice_total <= -2000 AND NOT (upper(t.invoice_no) LIKE 'GJ%' OR upper(t.invoice_no) LIKE 'PE%')
