-- Vendor codes with at least one percent of all ledger lines (exact counts).
WITH c AS (SELECT vendor_code, count(*) AS c FROM jib_lines GROUP BY vendor_code),
n AS (SELECT count(*) AS n FROM jib_lines)
SELECT vendor_code, CAST(c AS BIGINT) AS est_lines, CAST(c / n AS DOUBLE) AS share
FROM c, n WHERE vendor_code IS NOT NULL AND c >= 0.01 * n
