-- The 2024 Q1 report written literally with global windows: padded span,
-- repeats, totals, cut, report order, runs of invoice numbers, filing names
-- and the scan names of each invoice's earliest cross-walk row.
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
),
kept AS (
  SELECT * FROM t
  WHERE invoice_no IS NOT NULL
    AND abs(invoice_total) >= 2000
    AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')
),
p AS (
  SELECT *, row_number() OVER (ORDER BY invoice_total DESC NULLS LAST, vendor_name ASC NULLS LAST,
                                        invoice_no ASC NULLS LAST, property ASC NULLS LAST,
                                        billing_cat ASC NULLS LAST, gross_amt DESC NULLS LAST,
                                        inv_ts ASC NULLS LAST, row_id) AS position
  FROM kept
),
r AS (
  SELECT *, CASE WHEN lag(invoice_no) OVER (ORDER BY position) = invoice_no THEN 0 ELSE 1 END AS is_first
  FROM p
),
n AS (SELECT *, sum(is_first) OVER (ORDER BY position ROWS UNBOUNDED PRECEDING) AS seq_no FROM r),
x AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) AS w
    FROM invoice_images WHERE invoice_no IS NOT NULL
  ) WHERE w = 1
)
SELECT n.row_id, CAST(n.position AS BIGINT) AS position, n.invoice_no, CAST(n.seq_no AS BIGINT) AS seq_no,
       CAST(n.first_amt AS DECIMAL(18,2)) AS first_amt,
       CAST(n.invoice_total AS DECIMAL(28,2)) AS invoice_total,
       CASE WHEN n.is_first = 1 THEN 'S202401-' || printf('%03d', n.seq_no) || '.pdf' ELSE '0' END AS filing_name,
       CASE WHEN x.image_1 IS NULL OR regexp_full_match(x.image_1, '[\s\pZ\x{0B}\x{85}]*') THEN '0' ELSE x.image_1 END AS image_1,
       CASE WHEN x.image_2 IS NULL OR regexp_full_match(x.image_2, '[\s\pZ\x{0B}\x{85}]*') THEN '0' ELSE x.image_2 END AS image_2,
       CASE WHEN x.image_3 IS NULL OR regexp_full_match(x.image_3, '[\s\pZ\x{0B}\x{85}]*') THEN '0' ELSE x.image_3 END AS image_3,
       CASE WHEN x.image_4 IS NULL OR regexp_full_match(x.image_4, '[\s\pZ\x{0B}\x{85}]*') THEN '0' ELSE x.image_4 END AS image_4
FROM n LEFT JOIN x ON n.invoice_no = x.invoice_no
