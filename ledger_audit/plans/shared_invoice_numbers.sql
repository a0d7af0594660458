-- Invoice numbers billed under two or more vendor codes.
SELECT invoice_no, list_sort(list_distinct(list(vendor_code))) AS vendor_codes,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(gross_amt) AS DECIMAL(28,2)) AS gross_sum
FROM jib_lines WHERE invoice_no IS NOT NULL
GROUP BY invoice_no HAVING count(DISTINCT vendor_code) >= 2
