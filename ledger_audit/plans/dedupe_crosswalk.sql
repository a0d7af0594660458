-- One cross-walk entry per invoice number: the lowest row_id wins; blank slots show '0'.
WITH winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) AS w
    FROM invoice_images WHERE invoice_no IS NOT NULL
  ) WHERE w = 1
),
counts AS (SELECT invoice_no, CAST(count(*) AS BIGINT) AS rows FROM invoice_images WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT w.invoice_no, CASE WHEN (w.image_1 IS NULL OR regexp_full_match(w.image_1, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE w.image_1 END AS image_1, CASE WHEN (w.image_2 IS NULL OR regexp_full_match(w.image_2, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE w.image_2 END AS image_2,
       CASE WHEN (w.image_3 IS NULL OR regexp_full_match(w.image_3, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE w.image_3 END AS image_3, CASE WHEN (w.image_4 IS NULL OR regexp_full_match(w.image_4, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE w.image_4 END AS image_4, c.rows
FROM winner w JOIN counts c USING (invoice_no)
