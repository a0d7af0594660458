-- Canonical spelling of every vendor name by NFC, trim, collapsed spaces, upper case.
WITH c AS (SELECT vendor_name, count(*) AS c FROM jib_lines WHERE vendor_name IS NOT NULL GROUP BY ALL),
k AS (
  SELECT *, upper(regexp_replace(regexp_replace(nfc_normalize(vendor_name), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) AS norm
  FROM c
),
g AS (SELECT norm, arg_min(vendor_name, (-c, vendor_name)) AS canonical, CAST(count(*) AS BIGINT) AS spellings FROM k GROUP BY norm)
SELECT vendor_name, canonical, spellings FROM k JOIN g USING (norm)
