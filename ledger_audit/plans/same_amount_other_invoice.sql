-- Pairs of one vendor's invoices with equal non-zero totals dated at most 30 days apart.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
), groups AS (
  SELECT vendor_name, invoice_no, property, billing_cat, gross_amt FROM jib_lines GROUP BY ALL
),
totals AS (
  SELECT invoice_no, CAST(coalesce(sum(gross_amt), 0) AS DECIMAL(28,2)) AS invoice_total
  FROM groups WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
inv AS (
  SELECT t.invoice_no, t.invoice_total, a.vendor_code, a.first_ts,
         abs(t.invoice_total) >= 2000 AND NOT (upper(t.invoice_no) LIKE 'GJ%' OR upper(t.invoice_no) LIKE 'PE%') AS reported
  FROM totals t JOIN (SELECT invoice_no, min(vendor_code) AS vendor_code, min(inv_ts) AS first_ts
                      FROM parsed WHERE invoice_no IS NOT NULL GROUP BY invoice_no) a USING (invoice_no)
),
v AS (SELECT * FROM inv WHERE vendor_code IS NOT NULL AND first_ts IS NOT NULL AND invoice_total <> 0)
SELECT a.invoice_no AS invoice_a, b.invoice_no AS invoice_b, a.vendor_code, a.invoice_total,
       CAST(abs(date_diff('day', CAST(a.first_ts AS DATE), CAST(b.first_ts AS DATE))) AS INTEGER) AS days
FROM v a JOIN v b ON a.vendor_code = b.vendor_code AND a.invoice_total = b.invoice_total AND a.invoice_no < b.invoice_no
WHERE abs(date_diff('day', CAST(a.first_ts AS DATE), CAST(b.first_ts AS DATE))) <= 30
