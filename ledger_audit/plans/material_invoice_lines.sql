-- Lines of the 2024 Q1 period's material invoices, written literally with
-- global windows: date order, padded span, repeats counted once, totals per
-- exact invoice number, materiality and prefix cut.
WITH l AS (
  SELECT row_id, vendor_name, invoice_no, property, billing_cat, gross_amt,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
o AS (SELECT *, row_number() OVER (ORDER BY inv_ts NULLS LAST, row_id) AS rn FROM l),
b AS (
  SELECT min(rn) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS lo,
         max(rn) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS hi
  FROM o
),
s AS (SELECT o.* FROM o, b WHERE b.lo IS NULL OR o.rn BETWEEN b.lo - 1 AND b.hi + 1),
d AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_name, invoice_no, property, billing_cat, gross_amt
                               ORDER BY inv_ts NULLS LAST, row_id) AS k
  FROM s
),
f AS (SELECT *, CASE WHEN k > 1 THEN 0 ELSE gross_amt END AS first_amt FROM d),
t AS (
  SELECT *, CASE WHEN invoice_no IS NOT NULL
                 THEN coalesce(sum(first_amt) OVER (PARTITION BY invoice_no), 0) END AS invoice_total
  FROM f
)
SELECT row_id, invoice_no,
       CAST(first_amt AS DECIMAL(18,2)) AS first_amt,
       CAST(invoice_total AS DECIMAL(28,2)) AS invoice_total
FROM t
WHERE invoice_no IS NOT NULL
  AND abs(invoice_total) >= 2000
  AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')
