-- One report per month of 2024 months 1-3: exact months, numbering per month.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
m AS (SELECT *, strftime(inv_ts, '%Y%m') AS period FROM parsed
      WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)),
d AS (
  SELECT *, row_number() OVER (PARTITION BY period, vendor_name, invoice_no, property, billing_cat, gross_amt
                               ORDER BY inv_ts NULLS LAST, row_id) AS k
  FROM m
),
f AS (SELECT *, CASE WHEN k > 1 THEN 0 ELSE gross_amt END AS first_amt FROM d),
t AS (
  SELECT *, CASE WHEN invoice_no IS NOT NULL THEN coalesce(sum(first_amt) OVER (PARTITION BY period, invoice_no), 0) END
         AS invoice_total
  FROM f
),
kept AS (
  SELECT * FROM t WHERE invoice_no IS NOT NULL AND abs(invoice_total) >= 2000
    AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')
),
p AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY invoice_total DESC NULLS LAST, vendor_name ASC NULLS LAST, invoice_no ASC NULLS LAST,
                 property ASC NULLS LAST, billing_cat ASC NULLS LAST, gross_amt DESC NULLS LAST,
                 inv_ts ASC NULLS LAST, row_id) AS position FROM kept),
r AS (SELECT *, CASE WHEN lag(invoice_no) OVER (PARTITION BY period ORDER BY position) = invoice_no THEN 0 ELSE 1 END
         AS is_first FROM p),
n AS (SELECT *, sum(is_first) OVER (PARTITION BY period ORDER BY position ROWS UNBOUNDED PRECEDING) AS seq_no FROM r)
SELECT period, row_id, invoice_no, CAST(seq_no AS BIGINT) AS seq_no, CAST(first_amt AS DECIMAL(18,2)) AS first_amt,
       CAST(invoice_total AS DECIMAL(28,2)) AS invoice_total,
       CASE WHEN is_first = 1 THEN 'S20' || substr(period, 3, 2) || substr(period, 5, 2) || '-' || printf('%03d', seq_no) || '.pdf'
            ELSE '0' END AS filing_name
FROM n
