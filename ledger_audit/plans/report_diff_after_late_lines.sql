-- The 2024 Q1 report as filed on 2024-04-15 and as of now, each written
-- literally with global windows, and the lines that differ.
WITH l AS (
  SELECT row_id, vendor_name, invoice_no, property, billing_cat, gross_amt, loaded_at,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
v AS (
  SELECT 'new' AS v, * FROM l
  UNION ALL
  SELECT 'old' AS v, * FROM l WHERE loaded_at <= TIMESTAMP '2024-04-15 00:00:00'
),
o AS (SELECT *, row_number() OVER (PARTITION BY v ORDER BY inv_ts NULLS LAST, row_id) AS rn FROM v),
b AS (
  SELECT v, min(rn) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS lo,
         max(rn) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS hi
  FROM o GROUP BY v
),
s AS (SELECT o.* FROM o JOIN b USING (v) WHERE b.lo IS NULL OR o.rn BETWEEN b.lo - 1 AND b.hi + 1),
d AS (
  SELECT *, row_number() OVER (PARTITION BY v, vendor_name, invoice_no, property, billing_cat, gross_amt
                               ORDER BY inv_ts NULLS LAST, row_id) AS k
  FROM s
),
t AS (SELECT *, coalesce(sum(CASE WHEN k = 1 THEN gross_amt END) OVER (PARTITION BY v, invoice_no), 0) AS total FROM d),
p AS (
  SELECT *, row_number() OVER (PARTITION BY v ORDER BY total DESC, vendor_name ASC NULLS LAST, invoice_no,
                               property ASC NULLS LAST, billing_cat ASC NULLS LAST, gross_amt DESC NULLS LAST,
                               inv_ts ASC NULLS LAST, row_id) AS position
  FROM t
  WHERE invoice_no IS NOT NULL AND abs(total) >= 2000
    AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')
),
r AS (
  SELECT *, CASE WHEN lag(invoice_no) OVER (PARTITION BY v ORDER BY position) = invoice_no THEN 0 ELSE 1 END AS is_first
  FROM p
),
q AS (SELECT *, sum(is_first) OVER (PARTITION BY v ORDER BY position ROWS UNBOUNDED PRECEDING) AS seq_no FROM r),
n AS (
  SELECT v, row_id, invoice_no, CAST(total AS DECIMAL(28,2)) AS total, CAST(seq_no AS BIGINT) AS seq_no,
         CASE WHEN is_first = 1 THEN 'S202401-' || printf('%03d', seq_no) || '.pdf' ELSE '0' END AS filing_name
  FROM q
)
SELECT coalesce(a.row_id, z.row_id) AS row_id, coalesce(a.invoice_no, z.invoice_no) AS invoice_no,
       a.total AS old_total, z.total AS new_total, a.seq_no AS old_seq_no, z.seq_no AS new_seq_no,
       a.filing_name AS old_filing_name, z.filing_name AS new_filing_name
FROM (SELECT * FROM n WHERE v = 'old') a FULL JOIN (SELECT * FROM n WHERE v = 'new') z ON a.row_id = z.row_id
WHERE a.total IS DISTINCT FROM z.total OR a.seq_no IS DISTINCT FROM z.seq_no OR a.filing_name IS DISTINCT FROM z.filing_name
