-- Ledger invoice numbers matching the cross-walk only after trim and upper-case.
WITH inv AS (SELECT DISTINCT invoice_no FROM jib_lines WHERE invoice_no IS NOT NULL),
missing AS (SELECT invoice_no FROM inv WHERE invoice_no NOT IN (SELECT invoice_no FROM invoice_images WHERE invoice_no IS NOT NULL)),
loose AS (
  SELECT upper(regexp_replace(invoice_no, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS k, arg_min(invoice_no, row_id) AS candidate
  FROM invoice_images WHERE invoice_no IS NOT NULL GROUP BY 1
)
SELECT m.invoice_no, l.candidate FROM missing m JOIN loose l ON upper(regexp_replace(m.invoice_no, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) = l.k
