-- Invoice months with lines loaded after 2025-07-01.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
)
SELECT strftime(inv_ts, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS new_lines,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS new_invoices, max(loaded_at) AS last_loaded
FROM parsed WHERE loaded_at > TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1
