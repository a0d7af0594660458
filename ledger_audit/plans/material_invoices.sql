-- Per material invoice of 2024 months 1-3 (padded span): total, lines, repeats, vendors.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
o AS (SELECT *, row_number() OVER (ORDER BY inv_ts NULLS LAST, row_id) AS rn FROM parsed),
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
per AS (
  SELECT invoice_no,
         CAST(coalesce(sum(gross_amt) FILTER (WHERE k = 1), 0) AS DECIMAL(28,2)) AS invoice_total,
         CAST(count(*) AS BIGINT) AS line_count,
         CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS repeat_lines,
         CAST(count(DISTINCT vendor_name) AS BIGINT) AS vendor_count
  FROM d WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)
SELECT * FROM per
WHERE abs(invoice_total) >= 2000 AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')
