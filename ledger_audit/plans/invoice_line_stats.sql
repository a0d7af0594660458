-- Shape of each invoice.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
)
SELECT invoice_no, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT property) AS BIGINT) AS properties,
       CAST(count(DISTINCT vendor_code) AS BIGINT) AS vendors, min(inv_ts) AS first_ts, max(inv_ts) AS last_ts,
       CAST(count(*) FILTER (WHERE inv_ts IS NULL) AS BIGINT) AS undated, CAST(sum(gross_amt) AS DECIMAL(28,2)) AS gross_sum
FROM parsed WHERE invoice_no IS NOT NULL GROUP BY invoice_no
