-- Repeat flags over the whole ledger with a window per charge.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
)
SELECT row_id,
       row_number() OVER w > 1 AS is_repeat,
       CAST(CASE WHEN row_number() OVER w > 1 THEN 0 ELSE gross_amt END AS DECIMAL(18,2)) AS first_amt,
       CAST(count(*) OVER (PARTITION BY vendor_name, invoice_no, property, billing_cat, gross_amt) AS BIGINT) AS group_size
FROM parsed
WINDOW w AS (PARTITION BY vendor_name, invoice_no, property, billing_cat, gross_amt ORDER BY inv_ts NULLS LAST, row_id)
