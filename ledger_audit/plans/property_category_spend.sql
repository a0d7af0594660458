-- Deduplicated spend per property, normalised category and year.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
g AS (
  SELECT vendor_name, invoice_no, property, billing_cat, gross_amt, count(*) AS n, min(inv_ts) AS first_ts
  FROM parsed GROUP BY ALL
)
SELECT property, upper(regexp_replace(billing_cat, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS category,
       CAST(year(first_ts) AS INTEGER) AS year,
       CAST(coalesce(sum(gross_amt), 0) AS DECIMAL(28,2)) AS gross, CAST(sum(n) AS BIGINT) AS lines
FROM g WHERE first_ts IS NOT NULL GROUP BY 1, 2, 3
