-- Cross-walk rows whose trimmed, upper-cased number the ledger never has.
WITH keys AS (SELECT DISTINCT upper(regexp_replace(invoice_no, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS k FROM jib_lines WHERE invoice_no IS NOT NULL)
SELECT row_id, invoice_no,
       CAST((NOT (image_1 IS NULL OR regexp_full_match(image_1, '[\s\pZ\x{0B}\x{85}]*')))::INT + (NOT (image_2 IS NULL OR regexp_full_match(image_2, '[\s\pZ\x{0B}\x{85}]*')))::INT + (NOT (image_3 IS NULL OR regexp_full_match(image_3, '[\s\pZ\x{0B}\x{85}]*')))::INT + (NOT (image_4 IS NULL OR regexp_full_match(image_4, '[\s\pZ\x{0B}\x{85}]*')))::INT AS INTEGER) AS filled
FROM invoice_images x
WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.k = upper(regexp_replace(x.invoice_no, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')))
