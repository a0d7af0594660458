-- Sixteen link formulas per cross-walk invoice for 2024, first month 1.
WITH winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) AS w
    FROM invoice_images WHERE invoice_no IS NOT NULL
  ) WHERE w = 1
),
e AS (SELECT invoice_no, CASE WHEN (image_1 IS NULL OR regexp_full_match(image_1, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE image_1 END AS image_1, CASE WHEN (image_2 IS NULL OR regexp_full_match(image_2, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE image_2 END AS image_2, CASE WHEN (image_3 IS NULL OR regexp_full_match(image_3, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE image_3 END AS image_3,
             CASE WHEN (image_4 IS NULL OR regexp_full_match(image_4, '[\s\pZ\x{0B}\x{85}]*')) THEN '0' ELSE image_4 END AS image_4 FROM winner)
SELECT invoice_no,
       CASE WHEN image_1 = '0' OR regexp_replace(image_1, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_1, '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_1, '"', '""') || '")' END AS web_1_cur,
       CASE WHEN image_1 = '0' OR regexp_replace(image_1, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_1, '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_1, '"', '""') || '")' END AS web_1_next,
       CASE WHEN image_2 = '0' OR regexp_replace(image_2, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_2, '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_2, '"', '""') || '")' END AS web_2_cur,
       CASE WHEN image_2 = '0' OR regexp_replace(image_2, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_2, '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_2, '"', '""') || '")' END AS web_2_next,
       CASE WHEN image_3 = '0' OR regexp_replace(image_3, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_3, '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_3, '"', '""') || '")' END AS web_3_cur,
       CASE WHEN image_3 = '0' OR regexp_replace(image_3, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_3, '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_3, '"', '""') || '")' END AS web_3_next,
       CASE WHEN image_4 = '0' OR regexp_replace(image_4, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_4, '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_4, '"', '""') || '")' END AS web_4_cur,
       CASE WHEN image_4 = '0' OR regexp_replace(image_4, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_4, '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_4, '"', '""') || '")' END AS web_4_next,
       CASE WHEN image_1 = '0' OR regexp_replace(image_1, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_1, '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_1, '"', '""') || '")' END AS drive_1_cur,
       CASE WHEN image_1 = '0' OR regexp_replace(image_1, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_1, '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_1, '"', '""') || '")' END AS drive_1_next,
       CASE WHEN image_2 = '0' OR regexp_replace(image_2, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_2, '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_2, '"', '""') || '")' END AS drive_2_cur,
       CASE WHEN image_2 = '0' OR regexp_replace(image_2, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_2, '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_2, '"', '""') || '")' END AS drive_2_next,
       CASE WHEN image_3 = '0' OR regexp_replace(image_3, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_3, '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_3, '"', '""') || '")' END AS drive_3_cur,
       CASE WHEN image_3 = '0' OR regexp_replace(image_3, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_3, '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_3, '"', '""') || '")' END AS drive_3_next,
       CASE WHEN image_4 = '0' OR regexp_replace(image_4, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_4, '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\2024 Q1 Invoices\' || replace(image_4, '"', '""') || '")' END AS drive_4_cur,
       CASE WHEN image_4 = '0' OR regexp_replace(image_4, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = 'nan' THEN '0' ELSE '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_4, '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\2024 Q2 Invoices\' || replace(image_4, '"', '""') || '")' END AS drive_4_next
FROM e
