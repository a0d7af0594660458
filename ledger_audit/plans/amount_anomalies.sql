-- Lines whose log amount is more than five robust deviations from the vendor's median.
WITH l AS (
  SELECT row_id, vendor_code, gross_amt, ln(abs(CAST(gross_amt AS DOUBLE))) AS x
  FROM jib_lines WHERE vendor_code IS NOT NULL AND gross_amt IS NOT NULL AND gross_amt <> 0
),
m AS (SELECT vendor_code, median(x) AS m FROM l GROUP BY vendor_code HAVING count(*) >= 30),
d AS (SELECT l.*, abs(l.x - m.m) AS dev FROM l JOIN m USING (vendor_code)),
s AS (SELECT vendor_code, median(dev) AS s FROM d GROUP BY vendor_code HAVING median(dev) > 0)
SELECT row_id, vendor_code, gross_amt, CAST(dev / (1.4826 * s) AS DOUBLE) AS score
FROM d JOIN s USING (vendor_code) WHERE dev / (1.4826 * s) > 5
