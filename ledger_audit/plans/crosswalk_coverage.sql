-- Per first-date month: material invoices with and without a scan entry.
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
  SELECT invoice_no, CAST(coalesce(sum(gross_amt), 0) AS DECIMAL(28,2)) AS invoice_total
  FROM groups WHERE invoice_no IS NOT NULL GROUP BY invoice_no
), winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) AS w
    FROM invoice_images WHERE invoice_no IS NOT NULL
  ) WHERE w = 1
),
firsts AS (SELECT invoice_no, min(inv_ts) AS first_ts FROM parsed WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
m AS (
  SELECT t.invoice_no, strftime(f.first_ts, '%Y-%m') AS month,
         w.invoice_no IS NOT NULL AND NOT (w.image_1 IS NULL OR regexp_full_match(w.image_1, '[\s\pZ\x{0B}\x{85}]*')) AS scanned
  FROM totals t JOIN firsts f USING (invoice_no) LEFT JOIN winner w ON w.invoice_no = t.invoice_no
  WHERE abs(t.invoice_total) >= 2000 AND NOT (upper(t.invoice_no) LIKE 'GJ%' OR upper(t.invoice_no) LIKE 'PE%')
)
SELECT month, CAST(count(*) AS BIGINT) AS invoices, CAST(count(*) FILTER (WHERE scanned) AS BIGINT) AS with_scan,
       CAST(count(*) - count(*) FILTER (WHERE scanned) AS BIGINT) AS missing
FROM m GROUP BY month
