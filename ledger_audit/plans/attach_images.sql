-- Scan names for every ledger line by exact invoice number.
WITH winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) AS w
    FROM invoice_images WHERE invoice_no IS NOT NULL
  ) WHERE w = 1
)
SELECT l.row_id,
       CASE WHEN w.invoice_no IS NULL THEN '0' ELSE CASE WHEN (w.image_1 IS NULL OR regexp_full_match(w.image_1, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE w.image_1 END END AS image_1,
       CASE WHEN w.invoice_no IS NULL THEN '0' ELSE CASE WHEN (w.image_2 IS NULL OR regexp_full_match(w.image_2, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE w.image_2 END END AS image_2,
       CASE WHEN w.invoice_no IS NULL THEN '0' ELSE CASE WHEN (w.image_3 IS NULL OR regexp_full_match(w.image_3, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE w.image_3 END END AS image_3,
       CASE WHEN w.invoice_no IS NULL THEN '0' ELSE CASE WHEN (w.image_4 IS NULL OR regexp_full_match(w.image_4, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE w.image_4 END END AS image_4,
       w.invoice_no IS NOT NULL AS matched
FROM jib_lines l LEFT JOIN winner w ON l.invoice_no = w.invoice_no
