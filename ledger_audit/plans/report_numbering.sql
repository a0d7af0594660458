-- Positions, runs and filing names over the whole ledger, stamp 2401.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
d AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_name, invoice_no, property, billing_cat, gross_amt
                               ORDER BY inv_ts NULLS LAST, row_id) AS k
  FROM parsed
),
t AS (
  SELECT *, CASE WHEN invoice_no IS NOT NULL THEN coalesce(sum(CASE WHEN k > 1 THEN 0 ELSE gross_amt END)
                 OVER (PARTITION BY invoice_no), 0) END AS invoice_total
  FROM d
),
kept AS (
  SELECT * FROM t WHERE invoice_no IS NOT NULL AND abs(invoice_total) >= 2000
    AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')
),
p AS (SELECT *, row_number() OVER (ORDER BY invoice_total DESC NULLS LAST, vendor_name ASC NULLS LAST, invoice_no ASC NULLS LAST,
                 property ASC NULLS LAST, billing_cat ASC NULLS LAST, gross_amt DESC NULLS LAST,
                 inv_ts ASC NULLS LAST, row_id) AS position FROM kept),
r AS (SELECT *, CASE WHEN lag(invoice_no) OVER (ORDER BY position) = invoice_no THEN 0 ELSE 1 END AS is_first FROM p),
n AS (SELECT *, sum(is_first) OVER (ORDER BY position ROWS UNBOUNDED PRECEDING) AS seq_no FROM r)
SELECT row_id, CAST(position AS BIGINT) AS position, CAST(seq_no AS BIGINT) AS seq_no,
       printf('%03d', seq_no) AS seq_label,
       CASE WHEN is_first = 1 THEN 'S202401-' || printf('%03d', seq_no) || '.pdf' ELSE '0' END AS filing_name
FROM n
