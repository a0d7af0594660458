-- Vendor codes with two or more exact name spellings and the usual one.
WITH c AS (
  SELECT vendor_code, vendor_name, count(*) AS c FROM jib_lines
  WHERE vendor_code IS NOT NULL AND vendor_name IS NOT NULL GROUP BY ALL
)
SELECT vendor_code, CAST(count(*) AS BIGINT) AS variants, arg_min(vendor_name, (-c, vendor_name)) AS usual,
       CAST(max(c) / sum(c) AS DOUBLE) AS usual_share
FROM c GROUP BY vendor_code HAVING count(*) >= 2
