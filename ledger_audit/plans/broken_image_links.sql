-- References missing under one or both store roots in the quarter folders their links use.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
), winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) AS w
    FROM invoice_images WHERE invoice_no IS NOT NULL
  ) WHERE w = 1
),
firsts AS (SELECT invoice_no, min(inv_ts) AS t FROM parsed WHERE invoice_no IS NOT NULL AND inv_ts IS NOT NULL GROUP BY invoice_no),
slots AS (
  SELECT f.invoice_no, f.t, s.slot, s.image
  FROM firsts f JOIN winner w USING (invoice_no),
       LATERAL (VALUES (1, w.image_1), (2, w.image_2), (3, w.image_3), (4, w.image_4)) s(slot, image)
),
refs AS (
  SELECT *, year(t) AS y, quarter(t) AS q FROM slots
  WHERE NOT (image IS NULL OR regexp_full_match(image, '[\s\pZ\x{0B}\x{85}]*')) AND regexp_replace(image, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan')
),
folders AS (
  SELECT *, CAST(y AS VARCHAR) || ' Q' || CAST(q AS VARCHAR) || ' Invoices' AS f1,
         CAST(CASE WHEN q = 4 THEN y + 1 ELSE y END AS VARCHAR) || ' Q' || CAST(CASE WHEN q = 4 THEN 1 ELSE q + 1 END AS VARCHAR) || ' Invoices' AS f2
  FROM refs
),
roots AS (SELECT unnest(['F:', 'www.dropbox.com']) AS root),
miss AS (
  SELECT r.invoice_no, r.slot, r.image, roots.root
  FROM folders r, roots
  WHERE NOT EXISTS (SELECT 1 FROM image_files i WHERE i.root = roots.root AND i.file_name = r.image AND i.folder IN (r.f1, r.f2))
)
SELECT invoice_no, CAST(slot AS INTEGER) AS slot, image, list_sort(list(root)) AS missing_roots
FROM miss GROUP BY invoice_no, slot, image
