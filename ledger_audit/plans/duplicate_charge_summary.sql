-- Repeated charge lines per vendor code, first line by date order.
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
  SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY vendor_name, invoice_no, property, billing_cat, gross_amt) AS n,
         first_value(row_id) OVER w AS gid
  FROM parsed WINDOW w AS (PARTITION BY vendor_name, invoice_no, property, billing_cat, gross_amt ORDER BY inv_ts NULLS LAST, row_id)
)
SELECT vendor_code, CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS extra_lines,
       CAST(coalesce(sum(gross_amt) FILTER (WHERE k > 1), 0) AS DECIMAL(28,2)) AS extra_amount,
       CAST(count(DISTINCT gid) FILTER (WHERE n >= 2) AS BIGINT) AS groups
FROM r GROUP BY vendor_code HAVING count(*) FILTER (WHERE k > 1) > 0
