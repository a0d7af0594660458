-- First-digit shares per vendor with at least 100 non-zero amounts.
WITH l AS (
  SELECT vendor_code, CAST(regexp_extract(CAST(abs(gross_amt) AS VARCHAR), '[1-9]') AS INTEGER) AS d
  FROM jib_lines WHERE vendor_code IS NOT NULL AND gross_amt IS NOT NULL AND gross_amt <> 0
),
n AS (SELECT vendor_code, count(*) AS n FROM l GROUP BY vendor_code HAVING count(*) >= 100),
digits AS (SELECT unnest(range(1, 10)) AS digit),
c AS (
  SELECT n.vendor_code, digits.digit, n.n,
         (SELECT count(*) FROM l WHERE l.vendor_code = n.vendor_code AND l.d = digits.digit) AS lines
  FROM n, digits
),
s AS (SELECT *, lines / n AS share, log10(1 + 1 / digit) AS expected FROM c)
SELECT vendor_code, CAST(digit AS INTEGER) AS digit, CAST(lines AS BIGINT) AS lines, CAST(share AS DOUBLE) AS share,
       CAST(expected AS DOUBLE) AS expected,
       CAST(avg(abs(share - expected)) OVER (PARTITION BY vendor_code) AS DOUBLE) AS mad
FROM s
