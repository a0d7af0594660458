-- Per source file: lines and defects, repeats found across the whole ledger.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_name, invoice_no, property, billing_cat, gross_amt
                               ORDER BY row_id) AS k
  FROM parsed
)
SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE invoice_no IS NULL) AS BIGINT) AS no_invoice,
       CAST(count(*) FILTER (WHERE gross_amt IS NULL) AS BIGINT) AS no_amount,
       CAST(count(*) FILTER (WHERE inv_ts IS NULL) AS BIGINT) AS undated,
       CAST(count(*) FILTER (WHERE invoice_no <> regexp_replace(invoice_no, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS BIGINT) AS padded_invoice,
       CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS repeat_lines,
       CAST(sum(gross_amt) AS DECIMAL(28,2)) AS gross_sum
FROM r GROUP BY source_file
